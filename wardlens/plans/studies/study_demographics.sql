SELECT study_id, subject_id, hadm_id, admittime,
       anchor_age + year(admittime) - anchor_year AS age_admission, race, gender
FROM studies t, admissions s JOIN patients USING (subject_id)
WHERE EXISTS (FROM study_subjects l WHERE l.study_id = t.study_id AND l.subject_id = s.subject_id)
   OR study_id NOT IN (SELECT study_id FROM study_subjects WHERE subject_id IS NOT NULL)
