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
)
SELECT 'patient_age' AS extract_name, count(*) AS row_count, count(DISTINCT subject_id) AS subjects
FROM admissions JOIN patients USING (subject_id)
UNION ALL
SELECT 'patient_ethnicity', count(*), count(DISTINCT subject_id) FROM admissions
UNION ALL
SELECT 'patient_gender', count(*), count(DISTINCT subject_id) FROM patients
UNION ALL
SELECT 'icu_stays_by_diagnosis', count(*), count(DISTINCT subject_id)
FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version) JOIN icustays USING (hadm_id)
WHERE long_title IS NOT NULL AND hadm_id IN (SELECT hadm_id FROM admissions)
UNION ALL
SELECT 'sepsis_multi_diagnosis', count(*), count(DISTINCT subject_id)
FROM icustays JOIN septic USING (hadm_id) JOIN code_counts USING (hadm_id)
WHERE codes >= 2
UNION ALL
SELECT 'vital_signs', count(*), count(DISTINCT subject_id)
FROM chartevents JOIN d_items USING (itemid)
WHERE contains(lower(category), 'vital signs') AND stay_id IN (SELECT stay_id FROM icustays)
UNION ALL
SELECT 'ventilation_episodes', count(*), count(DISTINCT subject_id)
FROM episodes
WHERE last_time >= first_time + INTERVAL 18 SECOND
UNION ALL
SELECT 'icu_mortality', count(*), count(DISTINCT s.subject_id)
FROM icustays s
JOIN admissions USING (hadm_id)
LEFT JOIN patients p ON p.subject_id = s.subject_id
WHERE dod IS NOT NULL OR hospital_expire_flag = 1
