-- What becomes of each downloaded statement file.
WITH named AS (
    SELECT
        *,
        CASE WHEN file_name ILIKE '%ida%' THEN 'IDA' WHEN file_name ILIKE '%ibrd%' THEN 'IBRD' END AS source_system,
        split_part(split_part(file_name, '_', -1), '.', 1) AS written,
        CASE
            WHEN regexp_full_match(written, '\d\d-\d\d-\d{4}') THEN try_strptime(written, '%m-%d-%Y')::DATE
        END AS snapshot_date,
        'loan-snapshots/' || lower(source_system) || '/' || snapshot_date || '/' || file_name AS object_key,
        CASE WHEN json_valid(body) THEN body END::JSON AS content
    FROM loan_files
),
judged AS (
    SELECT
        *,
        CASE
            WHEN object_key IS NULL THEN 'bad_name'
            WHEN content IS NULL THEN 'bad_body'
            WHEN object_key IN (SELECT object_key FROM loan_documents) THEN 'exists'
            ELSE 'landed'
        END AS status
    FROM named
)
SELECT
    file_name,
    source_system,
    snapshot_date,
    object_key,
    status,
    CASE WHEN status = 'landed' AND json_type(content) = 'ARRAY' THEN json_array_length(content) END AS record_count
FROM judged
