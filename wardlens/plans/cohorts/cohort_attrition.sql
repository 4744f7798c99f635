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
s2 AS (FROM icustays SEMI JOIN admissions USING (hadm_id) SEMI JOIN patients USING (subject_id)),
s3 AS (FROM s2 SEMI JOIN septic USING (hadm_id)),
s4 AS (FROM s3 WHERE hadm_id IN (SELECT hadm_id FROM code_counts WHERE codes >= 2)),
s5 AS (
    FROM s4 WHERE hadm_id IN (
        SELECT hadm_id
        FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
        WHERE contains(lower(long_title), 'kidney')
    )
),
s6 AS (
    FROM s5 WHERE stay_id IN (
        SELECT stay_id FROM chartevents JOIN d_items USING (itemid)
        WHERE starts_with(lower(label), 'vent')
    )
),
s7 AS (
    FROM s6
    WHERE hadm_id IN (SELECT hadm_id FROM admissions WHERE hospital_expire_flag = 1)
       OR subject_id IN (SELECT subject_id FROM patients WHERE dod IS NOT NULL)
),
steps AS (
    SELECT 1 AS step_no, count(*) AS stays, count(DISTINCT subject_id) AS patients FROM icustays
    UNION ALL SELECT 2, count(*), count(DISTINCT subject_id) FROM s2
    UNION ALL SELECT 3, count(*), count(DISTINCT subject_id) FROM s3
    UNION ALL SELECT 4, count(*), count(DISTINCT subject_id) FROM s4
    UNION ALL SELECT 5, count(*), count(DISTINCT subject_id) FROM s5
    UNION ALL SELECT 6, count(*), count(DISTINCT subject_id) FROM s6
    UNION ALL SELECT 7, count(*), count(DISTINCT subject_id) FROM s7
)
SELECT *, coalesce(lag(stays) OVER (ORDER BY step_no) - stays, 0) AS excluded FROM steps
