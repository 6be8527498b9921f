-- Nulls, blanks and distinct values per column of the typed records.
WITH declared AS (
    SELECT 'ibrd_records' AS table_name, column_name FROM (DESCRIBE ibrd_records)
    UNION ALL
    SELECT 'ida_records', column_name FROM (DESCRIBE ida_records)
),
cells AS (
    SELECT 'ibrd_records' AS table_name, *
    FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM ibrd_records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))
    UNION ALL
    SELECT 'ida_records', *
    FROM (SELECT DISTINCT COLUMNS(*)::VARCHAR FROM ida_records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))
),
counted AS (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency FROM cells)
SELECT
    table_name,
    column_name,
    count(record_id) AS row_count,
    count(record_id) - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
    count(DISTINCT value) AS distinct_count,
    coalesce(max(frequency), 0) AS top_count
FROM declared
LEFT JOIN counted USING (table_name, column_name)
WHERE column_name != 'record_id'
GROUP BY ALL
