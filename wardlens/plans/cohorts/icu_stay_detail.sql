SELECT stay_id, s.subject_id, hadm_id, intime, los, gender, dod, race, hospital_expire_flag,
       anchor_age + year(admittime) - anchor_year AS age_admission,
       row_number() OVER in_order AS stay_seq,
       (epoch_us(intime) - epoch_us(lag(outtime) OVER in_order)) / 3.6e9 AS hours_since_previous
FROM icustays s
LEFT JOIN admissions USING (hadm_id)
LEFT JOIN patients p ON p.subject_id = s.subject_id
WINDOW in_order AS (PARTITION BY s.subject_id ORDER BY intime NULLS LAST, stay_id)
