SELECT stay_id, subject_id, hadm_id, icd_code, icd_version, long_title
FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version) JOIN icustays USING (hadm_id)
