WITH units AS (SELECT first_careunit, count(*) AS stays FROM icustays GROUP BY first_careunit),
entries AS (
    SELECT first_careunit, itemid, stay_id,
           (epoch_us(storetime) - epoch_us(charttime)) / 6e7 AS delay,
           (epoch_us(charttime) - epoch_us(lag(charttime) OVER series)) / 6e7 AS gap
    FROM chartevents JOIN icustays USING (stay_id)
    WHERE charttime IS NOT NULL
    WINDOW series AS (PARTITION BY stay_id, itemid ORDER BY charttime)
)
SELECT u.first_careunit, i.itemid, label AS vital_type, stays,
       count(DISTINCT stay_id) AS charted_stays, median(gap) FILTER (gap > 0) AS median_gap_minutes,
       median(delay) AS median_delay_minutes
FROM units u
JOIN d_items i ON contains(lower(category), 'vital signs')
LEFT JOIN entries e
  ON e.first_careunit IS NOT DISTINCT FROM u.first_careunit AND e.itemid = i.itemid
GROUP BY ALL
