WITH septic AS (
    SELECT DISTINCT hadm_id
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    WHERE regexp_matches(lower(long_title), 'sepsis|septicemia|^septic')
),
code_counts AS (
    SELECT hadm_id, count(DISTINCT icd_code) AS codes
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    GROUP BY hadm_id
),
events AS (
    SELECT DISTINCT subject_id, hadm_id, stay_id, charttime
    FROM chartevents JOIN d_items USING (itemid)
    WHERE starts_with(lower(label), 'vent') AND charttime IS NOT NULL
),
gaps AS (
    SELECT stay_id, epoch_us(charttime)
           - epoch_us(lag(charttime) OVER (PARTITION BY stay_id ORDER BY charttime)) AS gap
    FROM events
),
ventilation AS (
    SELECT stay_id, sum(gap) / 3.6e9 AS ventilated
    FROM gaps WHERE gap <= 14 * 3.6e9 GROUP BY stay_id
),
heart_rates AS (
    SELECT stay_id, avg(valuenum) AS mean_heart_rate
    FROM chartevents JOIN d_items USING (itemid)
    WHERE label = 'Heart Rate' AND isfinite(valuenum)
    GROUP BY stay_id
)
SELECT stay_id, s.subject_id, hadm_id, gender, race,
       anchor_age + year(admittime) - anchor_year AS age_admission, codes AS num_diagnoses,
       mean_heart_rate, coalesce(ventilated, 0) AS ventilation_hours,
       date_sub('day', intime, dod::TIMESTAMP) AS mortality_days
FROM icustays s
LEFT JOIN admissions USING (hadm_id)
LEFT JOIN patients p ON p.subject_id = s.subject_id
JOIN septic USING (hadm_id)
JOIN code_counts USING (hadm_id)
LEFT JOIN heart_rates USING (stay_id)
LEFT JOIN ventilation USING (stay_id)
WHERE codes >= 2
