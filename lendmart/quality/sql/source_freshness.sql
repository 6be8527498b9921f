-- Whether each portfolio received a file in the 30 days before the check.
SELECT
    source_system,
    count(object_key) AS file_count,
    max(landed_at) AS last_landed_at,
    if(last_landed_at >= TIMESTAMP '2025-06-25' - INTERVAL 720 HOUR, 'pass', 'warn') AS status
FROM (VALUES ('IBRD'), ('IDA')) AS portfolios(source_system)
LEFT JOIN statement_files ON upper(feed) = source_system
GROUP BY source_system
