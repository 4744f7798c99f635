SELECT s.subject_id, hadm_id, stay_id, intime AS icustay_admittime, dod,
       date_sub('day', intime, dod::TIMESTAMP) AS mortality_days,
       'ICU Patient Death' AS mortality_status
FROM icustays s
JOIN admissions USING (hadm_id)
LEFT JOIN patients p ON p.subject_id = s.subject_id
WHERE dod IS NOT NULL OR hospital_expire_flag = 1
