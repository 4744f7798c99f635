WITH events AS (
    SELECT DISTINCT subject_id, hadm_id, stay_id, charttime
    FROM chartevents JOIN d_items USING (itemid)
    WHERE starts_with(lower(label), 'vent') AND charttime IS NOT NULL
),
ventilated AS (
    SELECT stay_id, min(charttime) AS first_event, max(charttime) AS last_event
    FROM events
    GROUP BY stay_id
)
SELECT stay_id, first_event, last_event,
       1 + date_sub('day', first_event, last_event) AS ventilated_days,
       coalesce(dod <= first_event::DATE + 28, hospital_expire_flag = 1, false) AS died,
       if(died, 0, greatest(28 - ventilated_days, 0)) AS free_days
FROM icustays s
LEFT JOIN admissions USING (hadm_id)
LEFT JOIN patients p ON p.subject_id = s.subject_id
JOIN ventilated USING (stay_id)
