WITH grid AS (
    SELECT stay_id, intime, unnest(range(intime, outtime, INTERVAL 1 HOUR)) AS hour_start
    FROM icustays
),
means AS (
    SELECT stay_id,
           intime + to_hours((epoch_us(charttime) - epoch_us(intime)) // 3600000000) AS hour_start,
           avg(valuenum) FILTER (label = 'Heart Rate') AS heart_rate,
           avg(valuenum) FILTER (label = 'Mean Arterial Pressure') AS mean_pressure,
           avg(valuenum) FILTER (label = 'Breathing Rate') AS breathing_rate,
           avg(valuenum) FILTER (label = 'Oxygen Saturation') AS oxygen_saturation
    FROM chartevents JOIN d_items USING (itemid) JOIN icustays USING (stay_id)
    WHERE isfinite(valuenum) AND charttime >= intime
    GROUP BY ALL
)
SELECT stay_id, date_sub('hour', intime, hour_start) AS hour_no, hour_start,
       last_value(heart_rate IGNORE NULLS) OVER so_far AS heart_rate,
       last_value(mean_pressure IGNORE NULLS) OVER so_far AS mean_pressure,
       last_value(breathing_rate IGNORE NULLS) OVER so_far AS breathing_rate,
       last_value(oxygen_saturation IGNORE NULLS) OVER so_far AS oxygen_saturation
FROM grid LEFT JOIN means USING (stay_id, hour_start)
WINDOW so_far AS (PARTITION BY stay_id ORDER BY hour_start)
