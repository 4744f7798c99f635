SELECT s.subject_id, hadm_id, stay_id, date_sub('day', intime, dod::TIMESTAMP) AS mortality_days,
       CASE WHEN mortality_days <= 30 THEN 'ICU Mortality within 30 days'
            WHEN mortality_days > 30 THEN 'ICU Mortality beyond 30 days'
            WHEN dod IS NOT NULL OR hospital_expire_flag = 1 THEN 'ICU Patient Death'
            ELSE 'ICU Patient No Death' END AS mortality_status
FROM icustays s
JOIN admissions USING (hadm_id)
LEFT JOIN patients p ON p.subject_id = s.subject_id
