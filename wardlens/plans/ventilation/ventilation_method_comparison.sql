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
),
openings AS (
    SELECT *,
           if(charttime <= lag(charttime) OVER in_order + INTERVAL 14 HOUR, NULL, charttime)
               AS opens
    FROM events
    WINDOW in_order AS (PARTITION BY subject_id, hadm_id, stay_id ORDER BY charttime)
),
members AS (
    SELECT *,
           max(opens) OVER (PARTITION BY subject_id, hadm_id, stay_id ORDER BY charttime)
               AS first_time
    FROM openings
),
runs AS (
    SELECT subject_id, hadm_id, stay_id, first_time, max(charttime) AS last_time
    FROM members GROUP BY ALL
),
lengths AS (
    SELECT *, (epoch_us(last_time) - epoch_us(first_time) + 18000000) // 36000000 AS hundredths
    FROM (SELECT *, true AS is_episode FROM episodes UNION ALL SELECT *, false FROM runs)
)
SELECT subject_id, hadm_id, stay_id,
       count(*) FILTER (is_episode AND hundredths > 0) AS episodes,
       sum(hundredths) FILTER (is_episode) / 100 AS episode_hours,
       count(*) FILTER (NOT is_episode AND hundredths > 0) AS sessions,
       sum(hundredths) FILTER (NOT is_episode) / 100 AS session_hours
FROM lengths
GROUP BY ALL
