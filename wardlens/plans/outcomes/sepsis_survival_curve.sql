WITH septic AS (
    SELECT DISTINCT hadm_id
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    WHERE regexp_matches(lower(long_title), 'sepsis|septicemia|^septic')
),
followed AS (
    SELECT hadm_id IN (FROM septic) AS sepsis,
           coalesce(date_sub('day', intime, dod::TIMESTAMP), 366) AS death_day
    FROM icustays JOIN patients USING (subject_id)
    WHERE intime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) = 1
)
SELECT sepsis, day_no::INT AS day_no, count(*) FILTER (death_day >= day_no) AS at_risk,
       count(*) FILTER (death_day = day_no) AS deaths,
       count(*) FILTER (death_day > day_no) / count(*) AS survival
FROM followed, range(366) AS calendar(day_no)
WHERE death_day >= 0
GROUP BY ALL
