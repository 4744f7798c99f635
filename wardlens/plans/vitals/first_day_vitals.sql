WITH vital_readings AS (
    FROM chartevents JOIN d_items USING (itemid)
    WHERE contains(lower(category), 'vital signs') AND charttime IS NOT NULL AND isfinite(valuenum)
)
SELECT stay_id, itemid, label AS vital_type, count(*) AS readings, min(valuenum) AS min_value,
       max(valuenum) AS max_value, avg(valuenum) AS mean_value,
       first(valuenum ORDER BY charttime, storetime DESC NULLS LAST, valuenum DESC)
           AS opening_value,
       last(valuenum ORDER BY charttime, storetime NULLS FIRST, valuenum) AS closing_value
FROM vital_readings JOIN icustays USING (stay_id)
WHERE charttime >= intime AND charttime < intime + INTERVAL 24 HOUR
GROUP BY ALL
