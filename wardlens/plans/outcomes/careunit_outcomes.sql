WITH septic AS (
    SELECT DISTINCT hadm_id
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    WHERE regexp_matches(lower(long_title), 'sepsis|septicemia|^septic')
),
records AS (
    SELECT first_careunit, los, if(hospital_expire_flag = 1, 1, 0) AS died,
           floor((anchor_age + year(admittime) - anchor_year) / 10) AS band,
           hadm_id IN (FROM septic) AS sepsis
    FROM icustays s
    JOIN admissions USING (hadm_id)
    LEFT JOIN patients p ON p.subject_id = s.subject_id
)
SELECT first_careunit, count(*) AS stays, sum(died)::BIGINT AS deaths, sum(risk) AS expected_deaths,
       deaths / nullif(expected_deaths, 0) AS mortality_ratio,
       median(los) FILTER (isfinite(los)) AS median_los
FROM (SELECT *, avg(died) OVER (PARTITION BY band, sepsis) AS risk FROM records)
GROUP BY first_careunit
