WITH events AS (
    SELECT DISTINCT subject_id, hadm_id, stay_id, charttime
    FROM chartevents JOIN d_items USING (itemid)
    WHERE starts_with(lower(label), 'vent') AND charttime IS NOT NULL
),
openings AS (
    SELECT *,
           if(charttime <= lag(charttime) OVER in_order + INTERVAL 14 HOUR, NULL, charttime)
               AS opens
    FROM events
    WINDOW in_order AS (PARTITION BY stay_id ORDER BY charttime)
),
members AS (
    SELECT *, max(opens) OVER (PARTITION BY stay_id ORDER BY charttime)
               AS first_time
    FROM openings
),
runs AS (SELECT stay_id, first_time, max(charttime) AS last_time FROM members GROUP BY ALL),
current_values AS (
    FROM chartevents JOIN d_items USING (itemid)
    WHERE contains(lower(category), 'vital signs') AND charttime IS NOT NULL AND isfinite(valuenum)
    QUALIFY row_number() OVER (
        PARTITION BY stay_id, itemid, charttime ORDER BY storetime DESC NULLS LAST, valuenum DESC
    ) = 1
),
questions AS (
    SELECT stay_id, first_time, itemid
    FROM runs, (SELECT DISTINCT itemid FROM current_values)
)
SELECT q.stay_id, first_time AS ventilation_start, q.itemid, label AS vital_type,
       charttime, valuenum,
       (epoch_us(first_time) - epoch_us(charttime)) / 6e7 AS minutes_before
FROM questions q
ASOF JOIN current_values v
  ON q.stay_id = v.stay_id AND q.itemid = v.itemid AND first_time > charttime
