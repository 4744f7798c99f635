SELECT a.hadm_id, a.subject_id, a.dischtime, b.hadm_id AS next_hadm_id,
       (epoch_us(b.admittime) - epoch_us(a.dischtime)) / 8.64e10 AS days_to_next,
       coalesce(days_to_next <= 30, false) AS readmitted_30d,
       coalesce(b.hadm_id IN (SELECT hadm_id FROM icustays), false) AS next_in_icu
FROM admissions a
LEFT JOIN admissions b
  ON b.subject_id = a.subject_id AND b.hadm_id <> a.hadm_id AND b.admittime > a.dischtime
WHERE a.dischtime IS NOT NULL AND a.hospital_expire_flag IS DISTINCT FROM 1
  AND a.hadm_id IN (SELECT hadm_id FROM icustays)
QUALIFY row_number() OVER (PARTITION BY a.hadm_id ORDER BY b.admittime, b.hadm_id) = 1
