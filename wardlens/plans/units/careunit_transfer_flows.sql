WITH places AS (
    SELECT stay_id, intime AS since, first_careunit AS unit FROM icustays WHERE intime IS NOT NULL
    UNION ALL
    SELECT stay_id, transfertime, arg_max(careunit, transfer_id)
    FROM transfers JOIN icustays USING (stay_id)
    WHERE careunit IS NOT NULL AND transfertime > intime AND (transfertime < outtime OR outtime IS NULL)
    GROUP BY ALL
),
changes AS (
    FROM places
    WINDOW in_order AS (PARTITION BY stay_id ORDER BY since)
    QUALIFY row_number() OVER in_order = 1 OR lag(unit) OVER in_order IS DISTINCT FROM unit
),
moves AS (
    SELECT stay_id, unit AS from_careunit, lead(unit) OVER in_order AS to_careunit,
           since, lead(since) OVER in_order AS moved,
           lead(since) OVER (PARTITION BY stay_id, unit ORDER BY since) AS back
    FROM changes
    WINDOW in_order AS (PARTITION BY stay_id ORDER BY since)
)
SELECT from_careunit, to_careunit, count(*) AS moves, count(DISTINCT stay_id) AS stays,
       count(DISTINCT stay_id) FILTER (hospital_expire_flag = 1) AS deaths,
       median((epoch_us(moved) - epoch_us(since)) / 3600e6) AS median_hours,
       count(*) FILTER (back <= moved + INTERVAL 48 HOUR) AS returns_48h
FROM moves JOIN icustays USING (stay_id) LEFT JOIN admissions USING (hadm_id)
WHERE moved IS NOT NULL
GROUP BY ALL
