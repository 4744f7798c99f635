WITH records AS (
    SELECT gender, race, hospital_expire_flag, date_sub('day', intime, dod::TIMESTAMP) AS death_day,
           anchor_age + year(admittime) - anchor_year AS years_old,
           if(years_old >= 90, 90, floor(years_old / 10) * 10)::BIGINT AS age_band
    FROM icustays s
    JOIN admissions USING (hadm_id)
    LEFT JOIN patients p ON p.subject_id = s.subject_id
)
SELECT grouping(gender) = 0 AS by_gender, grouping(race) = 0 AS by_race,
       grouping(age_band) = 0 AS by_age, gender, race, age_band, count(*) AS stays,
       count(*) FILTER (hospital_expire_flag = 1) AS hospital_deaths,
       count(*) FILTER (death_day <= 30) AS deaths_30d,
       count(*) FILTER (death_day <= 90) AS deaths_90d,
       count(*) FILTER (death_day <= 365) AS deaths_365d,
       deaths_30d / stays AS rate_30d
FROM records
GROUP BY CUBE (gender, race, age_band)
HAVING count(*) > 0
