WITH places AS (
    SELECT stay_id, outtime, intime AS since, first_careunit AS unit
    FROM icustays WHERE intime < outtime
    UNION ALL
    SELECT stay_id, outtime, transfertime, arg_max(careunit, transfer_id)
    FROM transfers JOIN icustays USING (stay_id)
    WHERE careunit IS NOT NULL AND transfertime > intime AND transfertime < outtime
    GROUP BY ALL
),
spells AS (
    SELECT stay_id, unit, epoch_us(since) AS arrives,
           epoch_us(coalesce(lead(since) OVER (PARTITION BY stay_id ORDER BY since), outtime)) AS leaves
    FROM places
),
meetings AS (
    SELECT a.stay_id, a.unit, a.stay_id = b.stay_id AS with_itself,
           greatest(a.arrives, b.arrives) AS moment, least(a.leaves, b.leaves) - moment AS length
    FROM spells a JOIN spells b
      ON a.unit IS NOT DISTINCT FROM b.unit AND a.arrives < b.leaves AND b.arrives < a.leaves
),
loads AS (
    SELECT m.stay_id, moment, count(*) - 1 AS present
    FROM (SELECT DISTINCT stay_id, unit, moment FROM meetings) m
    JOIN spells s ON s.unit IS NOT DISTINCT FROM m.unit AND arrives <= moment AND moment < leaves
    GROUP BY ALL
),
means AS (
    SELECT stay_id, sum(if(with_itself, 0, length)) / sum(if(with_itself, length, 0)) AS mean_load
    FROM meetings GROUP BY ALL
)
SELECT stay_id, arg_min(present, moment) AS entry_load, max(present) AS peak_load, mean_load
FROM loads JOIN means USING (stay_id)
GROUP BY ALL
