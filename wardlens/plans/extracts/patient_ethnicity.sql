SELECT hadm_id, subject_id, race FROM admissions
