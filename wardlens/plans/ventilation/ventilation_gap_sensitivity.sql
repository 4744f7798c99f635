WITH events AS (
    SELECT DISTINCT subject_id, hadm_id, stay_id, charttime
    FROM chartevents JOIN d_items USING (itemid)
    WHERE starts_with(lower(label), 'vent') AND charttime IS NOT NULL
),
gaps AS (SELECT unnest([6, 8, 14, 24, 48]) AS gap_hours),
marked AS (
    SELECT *, if(charttime <= lag(charttime) OVER stay + to_hours(gap_hours), 0, 1) AS opens
    FROM events, gaps
    WINDOW stay AS (PARTITION BY gap_hours, subject_id, hadm_id, stay_id ORDER BY charttime)
),
runs AS (
    SELECT gap_hours, stay_id,
           (epoch_us(max(charttime)) - epoch_us(min(charttime)) + 18000000) // 36000000
               AS hundredths
    FROM (
        SELECT *, sum(opens) OVER stay AS run_no
        FROM marked
        WINDOW stay AS (PARTITION BY gap_hours, subject_id, hadm_id, stay_id ORDER BY charttime)
    )
    GROUP BY gap_hours, subject_id, hadm_id, stay_id, run_no
    HAVING hundredths > 0
)
SELECT gap_hours, count(hundredths) AS sessions, count(DISTINCT stay_id) AS stays,
       coalesce(sum(hundredths), 0) / 100 AS total_hours, median(hundredths / 100) AS median_hours
FROM gaps LEFT JOIN runs USING (gap_hours)
GROUP BY gap_hours
