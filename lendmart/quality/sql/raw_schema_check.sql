-- Per portfolio and key, the records in which it is missing, null, unreadable or readable.
WITH sizes AS (SELECT source_system, count(*) AS record_count FROM statement_records GROUP BY ALL)
SELECT
    source_system,
    field,
    declared_type,
    coalesce(max(record_count), 0) - count(object_key) AS missing_count,
    count(object_key) - count(raw_value) AS null_count,
    count(reason) AS unreadable_count,
    count(raw_value) - count(reason) AS readable_count
FROM (SELECT * FROM declared_fields FULL JOIN statement_values USING (source_system, field))
LEFT JOIN sizes USING (source_system)
GROUP BY ALL
