SELECT extract_name, subject_id, count(*) AS row_count, max(amount) FILTER (isfinite(amount)) AS largest
FROM (
    SELECT 'patient_age' AS extract_name, subject_id, age_admission::DOUBLE AS amount FROM {patient_age}
    UNION ALL SELECT 'patient_ethnicity', subject_id, NULL FROM admissions
    UNION ALL SELECT 'patient_gender', subject_id, NULL FROM patients
    UNION ALL SELECT 'sepsis_multi_diagnosis', subject_id, num_diagnoses FROM {sepsis_multi_diagnosis}
    UNION ALL SELECT 'vital_signs', subject_id, valuenum FROM {vital_signs}
    UNION ALL SELECT 'ventilation_episodes', subject_id, ventilation_hours FROM {ventilation_episodes}
    UNION ALL SELECT 'icu_mortality', subject_id, mortality_days FROM {icu_mortality}
    UNION ALL SELECT 'icu_stays_by_diagnosis', subject_id, los
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version) JOIN icustays USING (hadm_id)
    WHERE long_title IS NOT NULL AND hadm_id IN (SELECT hadm_id FROM admissions)
)
GROUP BY ALL
