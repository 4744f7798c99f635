WITH wanted AS (
    SELECT study_id, icd_code, icd_version, long_title
    FROM studies
    JOIN d_icd_diagnoses
      ON lower(long_title) LIKE lower(concat('%', diagnosis_term, '%')) ESCAPE '\'
),
matched AS (
    SELECT DISTINCT study_id, hadm_id FROM wanted JOIN diagnoses_icd USING (icd_code, icd_version)
),
chosen AS (
    SELECT study_id, stay_id, s.subject_id,
           if(limit_days IS NULL, dod IS NOT NULL OR hospital_expire_flag = 1,
              date_sub('day', intime, dod::TIMESTAMP) <= limit_days) AS died
    FROM icustays s
    JOIN admissions USING (hadm_id)
    LEFT JOIN patients p ON p.subject_id = s.subject_id
    JOIN matched USING (hadm_id)
    JOIN studies t USING (study_id)
    WHERE EXISTS (FROM study_subjects l
        WHERE l.study_id = t.study_id AND l.subject_id = s.subject_id)
       OR study_id NOT IN (SELECT study_id FROM study_subjects WHERE subject_id IS NOT NULL)
),
charted AS (
    SELECT study_id, stay_id, count(*) AS vital_rows
    FROM studies
    JOIN d_items
      ON vital_type IS NULL OR lower(label) LIKE lower('%' || vital_type || '%') ESCAPE '\'
    JOIN chartevents USING (itemid)
    WHERE contains(lower(category), 'vital signs')
    GROUP BY ALL
)
SELECT study_id, count(stay_id) AS stays, count(DISTINCT subject_id) AS patients,
       count(*) FILTER (died) AS deaths, coalesce(sum(vital_rows), 0)::BIGINT AS vital_rows
FROM studies LEFT JOIN chosen USING (study_id) LEFT JOIN charted USING (study_id, stay_id)
GROUP BY study_id
