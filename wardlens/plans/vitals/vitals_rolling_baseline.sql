WITH current_values AS (
    FROM chartevents JOIN d_items USING (itemid)
    WHERE contains(lower(category), 'vital signs') AND charttime IS NOT NULL AND isfinite(valuenum)
    QUALIFY row_number() OVER (
        PARTITION BY stay_id, itemid, charttime ORDER BY storetime DESC NULLS LAST, valuenum DESC
    ) = 1
)
SELECT stay_id, itemid, charttime, valuenum, count(*) OVER baseline AS baseline_count,
       avg(valuenum) OVER baseline AS baseline_mean, min(valuenum) OVER baseline AS baseline_min,
       max(valuenum) OVER baseline AS baseline_max
FROM current_values
WINDOW baseline AS (
    PARTITION BY stay_id, itemid ORDER BY charttime
    RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
