-- The keys of a statement record are the columns of its portfolio's typed table.
SELECT
    source_system,
    column_name AS field,
    replace(replace(lower(column_type), 'varchar', 'string'), ' ', '') AS declared_type
FROM (
    SELECT 'IBRD' AS source_system, column_name, column_type FROM (DESCRIBE ibrd_records)
    UNION ALL
    SELECT 'IDA', column_name, column_type FROM (DESCRIBE ida_records)
)
WHERE column_name NOT IN ('record_id', 'snapshot_date', 'uploaded_at')
