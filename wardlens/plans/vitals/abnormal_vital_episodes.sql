WITH current_values AS (
    FROM chartevents JOIN d_items USING (itemid)
    WHERE contains(lower(category), 'vital signs') AND charttime IS NOT NULL AND isfinite(valuenum)
    QUALIFY row_number() OVER (
        PARTITION BY stay_id, itemid, charttime ORDER BY storetime DESC NULLS LAST, valuenum DESC
    ) = 1
),
judged AS (
    SELECT *, CASE
        WHEN isfinite(lownormalvalue) AND valuenum < lownormalvalue THEN 'low'
        WHEN isfinite(highnormalvalue) AND valuenum > highnormalvalue THEN 'high'
        ELSE 'normal'
    END AS direction
    FROM current_values
),
numbered AS (
    SELECT *, lead(charttime) OVER series AS next_time,
           row_number() OVER series - row_number() OVER alike AS run_no
    FROM judged
    WINDOW series AS (PARTITION BY stay_id, itemid ORDER BY charttime),
           alike AS (PARTITION BY stay_id, itemid, direction ORDER BY charttime)
)
SELECT stay_id, itemid, min(charttime) AS episode_start, max(charttime) AS episode_end, direction,
       count(*) AS readings, if(direction = 'low', min(valuenum), max(valuenum)) AS worst_value,
       arg_max_null(next_time, charttime) AS next_charttime
FROM numbered
WHERE direction <> 'normal'
GROUP BY stay_id, itemid, direction, run_no
HAVING count(*) >= 2
