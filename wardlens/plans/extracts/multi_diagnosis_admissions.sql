SELECT DISTINCT subject_id, hadm_id
FROM icustays
WHERE hadm_id IN (
    SELECT hadm_id
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    GROUP BY hadm_id
    HAVING min(icd_code) < max(icd_code)
)
