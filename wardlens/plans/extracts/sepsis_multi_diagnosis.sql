WITH septic AS (
    SELECT DISTINCT hadm_id
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    WHERE regexp_matches(lower(long_title), 'sepsis|septicemia|^septic')
),
lists AS (
    SELECT hadm_id, count(DISTINCT icd_code) AS num_diagnoses,
           list_sort(list_distinct(list(icd_code))) AS icd_codes,
           list_sort(list_distinct(list(icd_version))) AS icd_versions,
           list_sort(list_distinct(list(long_title))) AS long_titles
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    GROUP BY hadm_id
)
SELECT subject_id, hadm_id, stay_id, num_diagnoses, icd_codes, icd_versions, long_titles
FROM icustays JOIN septic USING (hadm_id) JOIN lists USING (hadm_id)
WHERE num_diagnoses >= 2
