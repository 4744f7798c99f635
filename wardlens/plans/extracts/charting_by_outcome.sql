SELECT gender, hospital_expire_flag, category, count(*) AS chart_rows,
       count(DISTINCT stay_id) AS stays
FROM icustays s
JOIN admissions USING (hadm_id)
LEFT JOIN patients p ON p.subject_id = s.subject_id
JOIN chartevents USING (stay_id)
JOIN d_items USING (itemid)
WHERE s.hadm_id IN (
    SELECT hadm_id
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    WHERE contains(lower(long_title), 'failure')
)
GROUP BY ALL
