WITH grid AS (
    SELECT stay_id, intime, unnest(range(intime, outtime, INTERVAL 1 HOUR)) AS hour_start
    FROM icustays
),
means AS (
    SELECT stay_id,
           intime + to_hours((epoch_us(charttime) - epoch_us(intime)) // 3600000000) AS hour_start,
           avg(valuenum) FILTER (label = 'Breathing Rate' AND valuenum BETWEEN 3 AND 70) AS breaths,
           avg(valuenum) FILTER (label = 'Oxygen Saturation' AND valuenum BETWEEN 50 AND 100) AS oxygen,
           avg(valuenum) FILTER (label = 'Systolic Pressure' AND valuenum BETWEEN 40 AND 280) AS pressure,
           avg(valuenum) FILTER (label = 'Heart Rate' AND valuenum BETWEEN 20 AND 250) AS pulse
    FROM chartevents JOIN d_items USING (itemid) JOIN icustays USING (stay_id)
    WHERE charttime >= intime
    GROUP BY ALL
),
carried AS (
    SELECT stay_id, intime, hour_start,
           last_value(COLUMNS(['breaths', 'oxygen', 'pressure', 'pulse']) IGNORE NULLS) OVER recent
    FROM grid LEFT JOIN means USING (stay_id, hour_start)
    WINDOW recent AS (PARTITION BY stay_id ORDER BY hour_start ROWS 4 PRECEDING)
),
scored AS (
    SELECT *,
           CASE WHEN breaths <= 8 OR breaths > 24 THEN 3 WHEN breaths > 20 THEN 2
                WHEN breaths <= 11 THEN 1 ELSE 0 END
         + CASE WHEN oxygen <= 91 THEN 3 WHEN oxygen <= 93 THEN 2
                WHEN oxygen <= 95 THEN 1 ELSE 0 END
         + CASE WHEN pressure <= 90 OR pressure > 219 THEN 3 WHEN pressure <= 100 THEN 2
                WHEN pressure <= 110 THEN 1 ELSE 0 END
         + CASE WHEN pulse <= 40 OR pulse > 130 THEN 3 WHEN pulse > 110 THEN 2
                WHEN pulse <= 50 OR pulse > 90 THEN 1 ELSE 0 END AS score
    FROM carried
    WHERE breaths + oxygen + pressure + pulse IS NOT NULL
)
SELECT stay_id, count(*) AS scored_hours,
       max(score) FILTER (hour_start < intime + INTERVAL 24 HOUR) AS first_day_peak,
       max(score) AS peak, count(*) FILTER (score >= 5) AS alert_hours,
       min(hour_start) FILTER (score >= 5) AS first_alert
FROM scored
GROUP BY stay_id
