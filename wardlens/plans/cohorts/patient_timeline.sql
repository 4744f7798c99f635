WITH events AS (
    SELECT DISTINCT subject_id, hadm_id, stay_id, charttime
    FROM chartevents JOIN d_items USING (itemid)
    WHERE starts_with(lower(label), 'vent') AND charttime IS NOT NULL
),
history(subject_id, hadm_id, stay_id, kind_no, kind, event_time) AS (
    SELECT subject_id, hadm_id, NULL, 1, 'admit', admittime FROM admissions
    UNION ALL SELECT subject_id, hadm_id, stay_id, 2, 'icu_in', intime FROM icustays
    UNION ALL SELECT subject_id, hadm_id, stay_id, 3, 'vent_first', min(charttime)
              FROM events GROUP BY subject_id, hadm_id, stay_id
    UNION ALL SELECT subject_id, hadm_id, stay_id, 4, 'vent_last', max(charttime)
              FROM events GROUP BY subject_id, hadm_id, stay_id
    UNION ALL SELECT subject_id, hadm_id, stay_id, 5, 'icu_out', outtime FROM icustays
    UNION ALL SELECT subject_id, hadm_id, NULL, 6, 'discharge', dischtime FROM admissions
    UNION ALL SELECT subject_id, NULL, NULL, 7, 'death', dod + TIME '23:59:59' FROM patients
)
SELECT subject_id, row_number() OVER in_order AS event_seq, event_time, kind, hadm_id, stay_id
FROM history
WHERE event_time IS NOT NULL
WINDOW in_order AS (PARTITION BY subject_id ORDER BY event_time, kind_no, hadm_id, stay_id)
