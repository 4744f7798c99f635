WITH kidney AS (
    SELECT hadm_id, icd_code, icd_version, long_title
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    WHERE contains(lower(long_title), 'kidney')
)
SELECT subject_id, hadm_id, stay_id AS icustay_id, first_careunit, last_careunit, intime, outtime,
       los, gender, anchor_age AS age_at_admission, dod, icd_code, icd_version, long_title
FROM kidney JOIN icustays USING (hadm_id) LEFT JOIN patients USING (subject_id)
WHERE hadm_id IN (SELECT hadm_id FROM admissions)
