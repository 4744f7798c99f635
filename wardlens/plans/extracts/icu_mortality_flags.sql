SELECT s.subject_id, hadm_id, stay_id, hospital_expire_flag, dod, intime AS icustay_admittime,
       if(dod IS NOT NULL OR hospital_expire_flag = 1, 1, 0) AS mortality_flag,
       date_sub('day', intime, dod::TIMESTAMP) AS mortality_days
FROM icustays s
JOIN admissions USING (hadm_id)
LEFT JOIN patients p ON p.subject_id = s.subject_id
