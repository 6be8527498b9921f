-- Per statement, the raw records that disbursed more than their principal.
WITH amounts AS (
    SELECT
        object_key,
        record_index,
        max(try_cast(raw_value AS DECIMAL(12, 2))) FILTER (field LIKE 'disbursed_amount%')
            - max(try_cast(raw_value AS DECIMAL(12, 2))) FILTER (field LIKE 'original_principal_amount%') AS excess
    FROM statement_values
    JOIN declared_fields USING (source_system, field)
    WHERE reason IS NULL
    GROUP BY ALL
)
SELECT
    source_system,
    snapshot_date,
    count(*) AS record_count,
    count(excess) AS checked_count,
    count(*) FILTER (excess > 0) AS failed_count,
    coalesce(sum(excess) FILTER (excess > 0), 0) AS excess_usd,
    failed_count = 0 AS passed
FROM statement_records
LEFT JOIN amounts USING (object_key, record_index)
GROUP BY source_system, snapshot_date
