WITH followed AS (
    SELECT subject_id, hadm_id, stay_id, charttime,
           lead(charttime) OVER (stay ORDER BY charttime NULLS LAST, hadm_id) AS next_charttime,
           if(next_charttime <= charttime + INTERVAL 14 HOUR, 0, 1) AS boundary
    FROM chartevents JOIN d_items USING (itemid)
    WHERE starts_with(lower(label), 'vent')
    WINDOW stay AS (PARTITION BY subject_id, stay_id)
)
SELECT *, (sum(boundary) OVER (stay ORDER BY charttime NULLS LAST))::BIGINT AS grp
FROM followed
WINDOW stay AS (PARTITION BY subject_id, stay_id)
