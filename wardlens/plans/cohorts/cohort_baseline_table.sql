WITH septic AS (
    SELECT DISTINCT hadm_id
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    WHERE regexp_matches(lower(long_title), 'sepsis|septicemia|^septic')
),
measured AS (
    SELECT hadm_id IN (FROM septic) AS sepsis,
           unnest(['age', 'los', 'female', 'hospital_death']) AS measure,
           unnest([anchor_age + year(admittime) - anchor_year, if(isfinite(los), los, NULL),
                   (gender = 'F')::INT, (hospital_expire_flag = 1)::INT]) AS amount
    FROM icustays s
    LEFT JOIN admissions USING (hadm_id)
    LEFT JOIN patients p ON p.subject_id = s.subject_id
)
SELECT sepsis, measure, count(amount) AS present, count(*) - count(amount) AS missing,
       avg(amount) AS mean, stddev_samp(amount) AS sd, quantile_cont(amount, 0.25) AS q1,
       quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.75) AS q3
FROM measured
GROUP BY ALL
