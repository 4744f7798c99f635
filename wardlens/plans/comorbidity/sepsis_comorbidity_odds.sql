WITH septic AS (
    SELECT DISTINCT hadm_id
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    WHERE regexp_matches(lower(long_title), 'sepsis|septicemia|^septic')
),
population AS (SELECT DISTINCT hadm_id, hadm_id IN (FROM septic) AS sepsis FROM icustays),
totals AS (
    SELECT count(*) FILTER (sepsis) AS all_septic, count(*) FILTER (NOT sepsis) AS all_others
    FROM population
),
counts AS (
    SELECT icd_code, icd_version, long_title,
           count(DISTINCT hadm_id) FILTER (sepsis) AS sepsis_with,
           count(DISTINCT hadm_id) FILTER (NOT sepsis) AS other_with
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    JOIN population USING (hadm_id)
    WHERE long_title IS NULL OR NOT regexp_matches(lower(long_title), 'sepsis|septicemia|^septic')
    GROUP BY ALL
)
SELECT icd_code, icd_version, long_title, sepsis_with, all_septic - sepsis_with AS sepsis_without,
       other_with, all_others - other_with AS other_without,
       (2 * sepsis_with + 1) * (2 * other_without + 1)
           / ((2 * sepsis_without + 1) * (2 * other_with + 1)) AS odds_ratio
FROM counts, totals
