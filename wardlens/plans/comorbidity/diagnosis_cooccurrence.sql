WITH coded AS (
    SELECT DISTINCT hadm_id, icd_version || ':' || icd_code AS diagnosis
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY diagnosis) AS n FROM coded)
SELECT a.diagnosis AS diagnosis_a, b.diagnosis AS diagnosis_b, count(*) AS together,
       a.n AS count_a, b.n AS count_b,
       count(*) * (SELECT count(DISTINCT hadm_id) FROM coded) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.hadm_id = b.hadm_id AND a.diagnosis < b.diagnosis
GROUP BY a.diagnosis, b.diagnosis, a.n, b.n
HAVING count(*) >= 3
