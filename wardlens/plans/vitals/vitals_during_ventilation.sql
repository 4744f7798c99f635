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
vital_readings AS (
    FROM chartevents JOIN d_items USING (itemid)
    WHERE contains(lower(category), 'vital signs') AND charttime IS NOT NULL AND isfinite(valuenum)
)
SELECT stay_id, first_time AS ventilation_start, last_time AS ventilation_end, itemid,
       count(*) AS readings, min(valuenum) AS min_value, avg(valuenum) AS mean_value,
       max(valuenum) AS max_value
FROM runs JOIN vital_readings USING (stay_id)
WHERE first_time < last_time AND charttime BETWEEN first_time AND last_time
GROUP BY ALL
