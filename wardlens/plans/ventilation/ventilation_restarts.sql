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
    WINDOW in_order AS (PARTITION BY hadm_id ORDER BY charttime)
),
members AS (
    SELECT *, max(opens) OVER (PARTITION BY hadm_id ORDER BY charttime) AS first_time
    FROM openings
),
runs AS (SELECT hadm_id, first_time, max(charttime) AS last_time FROM members GROUP BY ALL)
SELECT hadm_id, row_number() OVER in_order AS period_no, first_time AS ventilation_start,
       last_time AS ventilation_end,
       (epoch_us(lead(first_time) OVER in_order) - epoch_us(last_time)) / 3.6e9 AS hours_off,
       coalesce(hours_off <= 48, false) AS restarted
FROM runs
WHERE first_time < last_time
WINDOW in_order AS (PARTITION BY hadm_id ORDER BY first_time)
