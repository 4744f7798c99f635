WITH current_values AS (
    FROM chartevents JOIN d_items USING (itemid)
    WHERE contains(lower(category), 'vital signs') AND charttime IS NOT NULL AND isfinite(valuenum)
    QUALIFY row_number() OVER (
        PARTITION BY stay_id, itemid, charttime ORDER BY storetime DESC NULLS LAST, valuenum DESC
    ) = 1
),
holding AS (
    SELECT *, lead(charttime) OVER (PARTITION BY stay_id, itemid ORDER BY charttime) AS next_time,
           least(coalesce(epoch_us(next_time) - epoch_us(charttime), 0) / 3.6e9, 4) AS held
    FROM current_values
)
SELECT stay_id, itemid, sum(held) AS covered_hours,
       sum(held * valuenum) / nullif(sum(held), 0) AS weighted_mean,
       sum(if(isfinite(lownormalvalue) AND valuenum < lownormalvalue, held, 0)) AS hours_low,
       sum(if(isfinite(highnormalvalue) AND valuenum > highnormalvalue, held, 0)) AS hours_high
FROM holding
GROUP BY ALL
