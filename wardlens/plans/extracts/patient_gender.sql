SELECT subject_id, gender FROM patients
