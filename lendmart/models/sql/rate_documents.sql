-- The sound rate documents with their envelopes.
SELECT
    *,
    try_cast(content ->> '$.uploaded_at' AS TIMESTAMP) AS uploaded_at,
    content ->> '$.data.base' AS base_currency,
    try(epoch_ms((content ->> '$.data.timestamp')::BIGINT * 1000)) AS reported_at,
    content -> '$.data.rates' AS entries
FROM rate_files
WHERE feed = 'fx'
    AND regexp_full_match(content ->> '$.uploaded_at', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    AND uploaded_at IS NOT NULL
    AND json_type(content, '$.data.timestamp') IN ('BIGINT', 'UBIGINT')
    AND json_type(content, '$.data.base') = 'VARCHAR'
    AND length(base_currency) <= 3
    AND json_type(entries) = 'OBJECT'
