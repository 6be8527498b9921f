-- The statement files with their envelopes. The defect of a sound document is null.
WITH stamped AS (
    SELECT
        *,
        [
            CASE
                WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d(T\d\d:\d\d.*)?') THEN try_cast(left(stamp, 10) AS DATE)
            END
            FOR stamp IN [content ->> '$.snapshot_date', content ->> '$.uploaded_at']
        ] AS stamps
    FROM statement_files
)
SELECT
    *,
    upper(nullif(feed, 'fx')) AS source_system,
    stamps[1] AS snapshot_date,
    stamps[2] AS uploaded_at,
    content -> '$.loans[*]' AS loans,
    CASE
        WHEN source_system IS NULL THEN 'unrouted'
        WHEN content IS NULL THEN 'invalid_json'
        WHEN snapshot_date IS NULL
            OR uploaded_at IS NULL
            OR json_type(content, '$.loans') IS DISTINCT FROM 'ARRAY'
            OR NOT list_has_all(['OBJECT'], json_type(content, '$.loans[*]')) THEN 'bad_envelope'
    END AS defect
FROM stamped
