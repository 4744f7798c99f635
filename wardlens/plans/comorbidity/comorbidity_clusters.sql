WITH RECURSIVE coded AS (
    SELECT DISTINCT hadm_id, icd_version || ':' || icd_code AS diagnosis
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
),
counted AS (SELECT *, count(*) OVER (PARTITION BY diagnosis) AS n FROM coded),
linked AS (
    SELECT a.diagnosis, b.diagnosis AS neighbour
    FROM counted a JOIN counted b ON a.hadm_id = b.hadm_id AND a.diagnosis <> b.diagnosis
    GROUP BY a.diagnosis, b.diagnosis, a.n, b.n
    HAVING count(*) >= 3 AND 10 * count(*) >= a.n + b.n - count(*)
),
reached(origin, diagnosis) AS (
    SELECT diagnosis, diagnosis FROM coded
    UNION
    SELECT origin, neighbour FROM reached JOIN linked USING (diagnosis)
)
SELECT origin AS diagnosis,
       (SELECT count(*) FROM coded WHERE coded.diagnosis = origin) AS admission_count,
       (SELECT count(*) FROM linked WHERE linked.diagnosis = origin) AS links,
       min(reached.diagnosis) AS cluster_name, count(*) AS cluster_size
FROM reached
GROUP BY origin
