WITH stay_days AS (
    SELECT first_careunit, intime::DATE AS entered, outtime::DATE AS exited,
           unnest(generate_series(intime::DATE, outtime::DATE, INTERVAL 1 DAY))::DATE AS census_date
    FROM icustays
    WHERE intime <= outtime
)
SELECT first_careunit, census_date, count(*) FILTER (census_date = entered) AS entries,
       count(*) FILTER (census_date = exited) AS exits,
       count(*) FILTER (census_date < exited) AS occupied
FROM stay_days
GROUP BY ALL
