WITH coded AS (
    SELECT DISTINCT hadm_id, icd_version || ':' || icd_code AS diagnosis
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
),
onsets AS (
    SELECT subject_id, diagnosis, epoch_us(min(admittime)) AS onset
    FROM coded JOIN admissions USING (hadm_id)
    GROUP BY ALL
),
pairs AS (
    SELECT a.diagnosis AS diagnosis_from, b.diagnosis AS diagnosis_to, count(*) AS patients,
           avg((b.onset - a.onset) / 8.64e10) AS mean_days
    FROM onsets a JOIN onsets b ON a.subject_id = b.subject_id AND a.onset < b.onset
    GROUP BY ALL
)
SELECT p.*, coalesce(r.patients, 0) AS reverse_patients
FROM pairs p
LEFT JOIN pairs r ON r.diagnosis_from = p.diagnosis_to AND r.diagnosis_to = p.diagnosis_from
WHERE p.patients >= 3
