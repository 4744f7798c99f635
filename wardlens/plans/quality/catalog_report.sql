WITH declared AS (
    SELECT table_name, column_name, data_type
    FROM information_schema.columns
    WHERE table_name IN ('patients', 'admissions', 'diagnoses_icd', 'd_icd_diagnoses',
                         'icustays', 'chartevents', 'd_items')
),
cells AS (
    SELECT 'patients' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM patients)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'admissions' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM admissions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'diagnoses_icd' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM diagnoses_icd)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'd_icd_diagnoses' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM d_icd_diagnoses)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'icustays' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM icustays)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'chartevents' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM chartevents)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'd_items' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM d_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT if(table_name IN ('icustays', 'chartevents', 'd_items'), 'icu', 'hosp') AS area,
       table_name, column_name, count(cells.table_name) AS row_count,
       count(cells.table_name) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
