-- What the raw loader does with each landed file.
SELECT
    object_key,
    landed_at,
    feed AS raw_table,
    CASE WHEN feed IS NULL THEN 'unrouted' WHEN content IS NULL THEN 'malformed' ELSE 'loaded' END AS status,
    CASE
        WHEN feed = 'fx' AND json_type(content, '$.data.rates') = 'OBJECT' THEN len(json_keys(content, '$.data.rates'))
        WHEN feed != 'fx' AND json_type(content, '$.loans') = 'ARRAY' THEN json_array_length(content, '$.loans')
    END::INT AS item_count
FROM landed_files
