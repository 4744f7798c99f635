WITH counts AS (
    SELECT first_careunit, icd_code, icd_version, long_title, count(DISTINCT stay_id) AS stays,
           count(DISTINCT stay_id) FILTER (hospital_expire_flag = 1) AS hospital_deaths
    FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    JOIN icustays USING (hadm_id)
    LEFT JOIN admissions USING (hadm_id)
    WHERE seq_num = 1
    GROUP BY ALL
)
SELECT first_careunit, (row_number() OVER ranking)::INT AS place, icd_code, icd_version, long_title,
       stays, hospital_deaths
FROM counts
WINDOW ranking AS (PARTITION BY first_careunit ORDER BY stays DESC, icd_version, icd_code)
QUALIFY place <= 10
