WITH RECURSIVE septic AS (
    SELECT DISTINCT hadm_id
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    WHERE regexp_matches(lower(long_title), 'sepsis|septicemia|^septic')
),
coded AS (
    SELECT DISTINCT hadm_id, icd_version || ':' || icd_code AS diagnosis
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
),
population AS (FROM septic SEMI JOIN icustays USING (hadm_id)),
needed AS (SELECT greatest(3, (count(*) + 199) // 200) FROM population),
found(hadm_id, members) AS (
    SELECT hadm_id, []::VARCHAR[] FROM population
    UNION ALL
    SELECT hadm_id, list_append(members, diagnosis)
    FROM found JOIN coded USING (hadm_id)
    WHERE len(members) < 5 AND diagnosis > coalesce(members[-1], '')
    QUALIFY count(*) OVER (PARTITION BY members, diagnosis) >= (FROM needed)
)
SELECT array_to_string(members, ',') AS diagnoses, len(members)::INT AS set_size,
       count(*) AS admission_count, count(*) / (SELECT count(*) FROM population) AS support
FROM found
WHERE len(members) > 0
GROUP BY members
