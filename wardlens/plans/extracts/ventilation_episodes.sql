WITH events AS (
    SELECT DISTINCT subject_id, hadm_id, stay_id, charttime
    FROM chartevents JOIN d_items USING (itemid)
    WHERE starts_with(lower(label), 'vent') AND charttime IS NOT NULL
),
moments AS (
    SELECT *, count(*) OVER next_hours = 1 AS closing
    FROM (SELECT DISTINCT subject_id, stay_id, charttime FROM events)
    WINDOW next_hours AS (
        PARTITION BY subject_id, stay_id ORDER BY charttime
        RANGE BETWEEN CURRENT ROW AND INTERVAL 14 HOUR FOLLOWING
    )
),
closings AS (
    SELECT *, count(*) FILTER (closing) OVER so_far AS closed
    FROM moments
    WINDOW so_far AS (PARTITION BY subject_id, stay_id ORDER BY charttime)
),
episodes AS (
    SELECT subject_id, hadm_id, stay_id, min(charttime) AS first_time, max(charttime) AS last_time
    FROM events JOIN closings USING (subject_id, stay_id, charttime)
    GROUP BY subject_id, hadm_id, stay_id, closed
)
SELECT subject_id, hadm_id, stay_id, first_time AS ventilation_start, last_time AS ventilation_end,
       (epoch_us(last_time) - epoch_us(first_time) + 18000000) // 36000000 / 100
           AS ventilation_hours
FROM episodes
WHERE ventilation_hours > 0
