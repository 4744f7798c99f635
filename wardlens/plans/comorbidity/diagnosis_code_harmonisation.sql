WITH words AS (
    SELECT icd_code, icd_version, len(listed) AS size, unnest(listed) AS word
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(long_title), '[\p{L}\p{Nd}]+')) AS listed
          FROM d_icd_diagnoses)
),
pairs AS (
    SELECT a.icd_code, a.icd_version, b.icd_code AS candidate,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM words a JOIN words b USING (word)
    WHERE a.icd_version = 9 AND b.icd_version = 10
    GROUP BY a.icd_code, a.icd_version, b.icd_code, a.size, b.size
),
choices AS (
    SELECT icd_code, icd_version, similarity, count(*) AS candidates, min(candidate) AS candidate
    FROM pairs WHERE similarity >= 0.75
    GROUP BY icd_code, icd_version, similarity
    QUALIFY similarity = max(similarity) OVER (PARTITION BY icd_code)
)
SELECT hadm_id, icd_code, icd_version,
       CASE WHEN d.icd_code IS NULL THEN 'unlisted' WHEN icd_version = 10 THEN 'kept'
            WHEN candidates = 1 THEN 'mapped' WHEN candidates > 1 THEN 'ambiguous'
            ELSE 'unmapped' END AS status,
       CASE status WHEN 'kept' THEN icd_code WHEN 'mapped' THEN candidate END AS code_10, similarity
FROM (SELECT DISTINCT hadm_id, icd_code, icd_version FROM diagnoses_icd)
LEFT JOIN d_icd_diagnoses d USING (icd_code, icd_version)
LEFT JOIN choices USING (icd_code, icd_version)
