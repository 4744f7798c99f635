WITH answers AS (
    SELECT subject_id, upper(trim(race, ' ')) AS answer, count(*) AS votes, max(admittime) AS latest
    FROM admissions
    WHERE answer NOT IN ('', 'UNKNOWN')
    GROUP BY ALL
),
chosen AS (
    SELECT *, count(*) OVER (PARTITION BY subject_id) AS different
    FROM answers
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY votes DESC, latest DESC, answer) = 1
)
SELECT subject_id, answer AS race, count(*) AS admission_count, coalesce(votes, 0) AS agreeing,
       coalesce(different, 0) AS distinct_races
FROM admissions LEFT JOIN chosen USING (subject_id)
GROUP BY subject_id, answer, votes, different
