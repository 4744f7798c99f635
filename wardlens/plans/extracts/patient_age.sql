SELECT subject_id, hadm_id, admittime, anchor_age + year(admittime) - anchor_year AS age_admission
FROM admissions JOIN patients USING (subject_id)
