WITH septic AS (
    SELECT DISTINCT hadm_id
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    WHERE regexp_matches(lower(long_title), 'sepsis|septicemia|^septic')
),
coded AS (
    SELECT DISTINCT hadm_id, icd_version || ':' || icd_code AS diagnosis
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
),
earlier AS (
    SELECT a.hadm_id, b.hadm_id AS prior_id
    FROM admissions a JOIN admissions b USING (subject_id)
    WHERE b.admittime < a.admittime AND b.admittime >= a.admittime - INTERVAL 365 DAY
),
history AS (
    SELECT DISTINCT e.hadm_id, diagnosis
    FROM earlier e JOIN coded c ON c.hadm_id = prior_id
),
known AS (FROM coded INTERSECT FROM history)
SELECT stay_id,
       (SELECT count(*) FROM earlier WHERE hadm_id = s.hadm_id) AS prior_admissions,
       (SELECT count(*) FROM history WHERE hadm_id = s.hadm_id) AS prior_diagnoses,
       (SELECT count(*) FROM known WHERE hadm_id = s.hadm_id) AS known_diagnoses,
       (SELECT count(*) FROM (FROM coded EXCEPT FROM known) WHERE hadm_id = s.hadm_id)
           AS new_diagnoses,
       hadm_id IN (SELECT hadm_id FROM earlier WHERE prior_id IN (FROM septic)) AS prior_sepsis
FROM icustays s
WHERE hadm_id IN (SELECT hadm_id FROM admissions)
