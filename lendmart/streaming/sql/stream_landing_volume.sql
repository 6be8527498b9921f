-- The files that each source landed per day.
-- Reads landed_files as statement_files.
-- Reads landed_files as rate_files.
WITH sound AS (
    SELECT origin, object_key, uploaded_at FROM statement_documents WHERE defect IS NULL
    UNION ALL
    SELECT origin, object_key, uploaded_at::DATE FROM rate_documents
)
SELECT
    coalesce(feed, 'unrouted') AS source,
    landed_at::DATE AS landed_day,
    count(*) AS file_count,
    sum(strlen(jsontext)) AS byte_count,
    count(*) - count(uploaded_at) AS unsound_count,
    count(*) FILTER (landed_at::DATE - uploaded_at >= 2) AS late_count
FROM landed_files
LEFT JOIN sound USING (origin, object_key)
GROUP BY ALL
