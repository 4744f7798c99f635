WITH on_admissions AS (
    SELECT count(*) AS checked,
           count(*) FILTER (p.subject_id IS NULL) AS admission_no_patient,
           count(*) FILTER (dischtime < admittime) AS admission_reversed
    FROM admissions LEFT JOIN patients p USING (subject_id)
),
on_stays AS (
    SELECT count(*) AS checked,
           count(*) FILTER (a.hadm_id IS NULL) AS stay_no_admission,
           count(*) FILTER (a.subject_id <> s.subject_id) AS stay_other_subject,
           count(*) FILTER (EXISTS (
               FROM icustays o
               WHERE o.subject_id = s.subject_id AND o.stay_id <> s.stay_id
                 AND o.intime < s.outtime AND s.intime < o.outtime
           )) AS stay_overlap
    FROM icustays s LEFT JOIN admissions a USING (hadm_id)
),
on_diagnoses AS (
    SELECT count(*) AS checked,
           count(*) FILTER (a.hadm_id IS NULL) AS diagnosis_no_admission,
           count(*) FILTER (d.icd_code IS NULL) AS diagnosis_unlisted
    FROM diagnoses_icd
    LEFT JOIN admissions a USING (hadm_id)
    LEFT JOIN d_icd_diagnoses d USING (icd_code, icd_version)
),
on_charts AS (
    SELECT count(*) AS checked,
           count(*) FILTER (s.stay_id IS NULL) AS chart_no_stay,
           count(*) FILTER (i.itemid IS NULL) AS chart_no_item,
           count(*) FILTER (s.subject_id <> c.subject_id OR s.hadm_id <> c.hadm_id)
               AS chart_other_ids,
           count(*) FILTER (charttime < intime OR charttime > outtime) AS chart_outside_stay,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chartevents)) AS chart_repeated
    FROM chartevents c LEFT JOIN icustays s USING (stay_id) LEFT JOIN d_items i USING (itemid)
),
figures AS (
    FROM on_admissions UNION ALL BY NAME FROM on_stays
    UNION ALL BY NAME FROM on_diagnoses UNION ALL BY NAME FROM on_charts
)
SELECT check_name, checked, failed
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (checked)) INTO NAME check_name VALUE failed)
