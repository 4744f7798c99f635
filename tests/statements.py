"""DuckDB reference queries for cohorts shared by several tests."""

SEPSIS_ADMISSIONS_SQL = """
    SELECT hadm_id FROM diagnoses_icd JOIN d_icd_diagnoses USING (icd_code, icd_version)
    WHERE regexp_matches(lower(long_title), 'sepsis|septicemia|^septic')
"""

FIRST_STAYS_SQL = f"""
    SELECT stay_id, first_careunit, gender, anchor_age + year(admittime) - anchor_year AS years,
           (years >= 65) IS TRUE AS age_65, (gender = 'M') IS TRUE AS male,
           hadm_id IN ({SEPSIS_ADMISSIONS_SQL}) AS sepsis,
           stay_id IN (SELECT stay_id FROM chartevents JOIN d_items USING (itemid)
                       WHERE label ILIKE 'vent%') AS ventilated,
           (hospital_expire_flag = 1) IS TRUE AS died,
           date_sub('day', intime, dod::TIMESTAMP) AS death_day
    FROM (FROM icustays WHERE intime IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) = 1)
    JOIN patients USING (subject_id)
    JOIN admissions USING (hadm_id)
"""
