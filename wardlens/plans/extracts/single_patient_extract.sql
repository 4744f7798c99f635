WITH septic AS (
    SELECT DISTINCT hadm_id
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    WHERE regexp_matches(lower(long_title), 'sepsis|septicemia|^septic')
),
code_counts AS (
    SELECT hadm_id, count(DISTINCT icd_code) AS codes
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    GROUP BY hadm_id
),
events AS (
    SELECT DISTINCT subject_id, hadm_id, stay_id, charttime
    FROM chartevents JOIN d_items USING (itemid)
    WHERE starts_with(lower(label), 'vent') AND charttime IS NOT NULL
),
moments AS (
    SELECT *, count(*) OVER next_hours = 1 AS closing
    FROM (SELECT DISTINCT subject_id, stay_id, charttime FROM events)
    WINDOW next_hours AS (
        PARTITION BY subject_id, stay_id ORDER BY charttime
        RANGE BETWEEN CURRENT ROW AND INTERVAL 14 HOUR FOLLOWING
    )
),
closings AS (
    SELECT *, count(*) FILTER (closing) OVER so_far AS closed
    FROM moments
    WINDOW so_far AS (PARTITION BY subject_id, stay_id ORDER BY charttime)
),
episodes AS (
    SELECT subject_id, hadm_id, stay_id, min(charttime) AS first_time, max(charttime) AS last_time
    FROM events JOIN closings USING (subject_id, stay_id, charttime)
    GROUP BY subject_id, hadm_id, stay_id, closed
),
records AS (
    SELECT 'ventilation_episodes' AS extract_name, subject_id, hadm_id, stay_id,
           first_time AS start_time, last_time AS end_time, NULL::VARCHAR AS detail,
           (epoch_us(last_time) - epoch_us(first_time) + 18000000) // 36000000 / 100 AS amount
    FROM episodes
    WHERE amount > 0
    UNION ALL
    SELECT 'sepsis_multi_diagnosis', subject_id, hadm_id, stay_id, NULL, NULL, NULL, codes
    FROM icustays JOIN septic USING (hadm_id) JOIN code_counts USING (hadm_id)
    WHERE codes >= 2
    UNION ALL
    SELECT 'vital_signs', subject_id, hadm_id, stay_id, charttime, NULL, label, valuenum
    FROM chartevents JOIN d_items USING (itemid)
    WHERE contains(lower(category), 'vital signs') AND stay_id IN (SELECT stay_id FROM icustays)
    UNION ALL
    SELECT 'icu_mortality', s.subject_id, hadm_id, stay_id, intime, NULL, 'ICU Patient Death',
           date_sub('day', intime, dod::TIMESTAMP)
    FROM icustays s
    JOIN admissions USING (hadm_id)
    LEFT JOIN patients p ON p.subject_id = s.subject_id
    WHERE dod IS NOT NULL OR hospital_expire_flag = 1
)
SELECT *
FROM records
WHERE subject_id = (
    SELECT subject_id
    FROM chartevents GROUP BY subject_id ORDER BY count(*) DESC, subject_id LIMIT 1
)
