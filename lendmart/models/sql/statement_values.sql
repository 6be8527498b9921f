-- Every key and value of every statement record. The reason of a readable value is null.
WITH keyed AS (SELECT *, unnest(json_keys(record)) AS field FROM statement_records)
SELECT
    object_key,
    source_system,
    record_index,
    field,
    record ->> field AS raw_value,
    CASE
        WHEN raw_value IS NULL OR coalesce(declared_type, 'string') = 'string' THEN NULL
        WHEN declared_type = 'date' THEN
            CASE
                WHEN NOT regexp_full_match(raw_value, '\d{4}-\d\d-\d\d(T\d\d:\d\d.*)?')
                    OR try_cast(left(raw_value, 10) AS DATE) IS NULL THEN 'bad_date'
            END
        WHEN NOT regexp_full_match(raw_value, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN 'bad_number'
        WHEN try_cast(raw_value AS DECIMAL(12, 2)) IS NULL THEN 'too_large'
        WHEN declared_type = 'decimal(4,2)' AND try_cast(raw_value AS DECIMAL(4, 2)) IS NULL THEN 'too_large'
    END AS reason
FROM keyed
LEFT JOIN declared_fields USING (source_system, field)
