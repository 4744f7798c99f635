WITH wanted AS (
    SELECT study_id, icd_code, icd_version, long_title
    FROM studies
    JOIN d_icd_diagnoses
      ON lower(long_title) LIKE lower(concat('%', diagnosis_term, '%')) ESCAPE '\'
)
SELECT study_id, subject_id, hadm_id, stay_id AS icustay_id, icd_code, icd_version, long_title
FROM wanted JOIN diagnoses_icd USING (icd_code, icd_version) JOIN icustays USING (hadm_id)
WHERE hadm_id IN (SELECT hadm_id FROM admissions)
