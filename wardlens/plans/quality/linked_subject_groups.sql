WITH RECURSIVE mentions(subject_id, kind, id) AS (
    SELECT subject_id, 'admission', hadm_id FROM admissions
    UNION SELECT subject_id, 'admission', hadm_id FROM icustays
    UNION SELECT subject_id, 'admission', hadm_id FROM chartevents
    UNION SELECT subject_id, 'stay', stay_id FROM icustays
    UNION SELECT subject_id, 'stay', stay_id FROM chartevents
),
linked AS (
    SELECT DISTINCT a.subject_id AS member, b.subject_id AS neighbour
    FROM mentions a JOIN mentions b USING (kind, id)
),
reached(subject_id, member) AS (
    SELECT subject_id, subject_id FROM mentions
    UNION
    SELECT subject_id, neighbour FROM reached JOIN linked USING (member)
)
SELECT subject_id, min(member) AS group_subject_id, count(*) AS group_size
FROM reached
GROUP BY subject_id
