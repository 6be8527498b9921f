-- What became of the records of each statement.
-- Reads standing_document_records as standing_records.
WITH fates AS (
    SELECT
        object_key,
        standing.borrowers_obligation_usd,
        CASE
            WHEN readable.source_system IS NULL THEN 'rejected'
            WHEN standing.source_system IS NULL THEN 'superseded'
            WHEN NOT is_loan THEN 'excluded'
            ELSE 'loaded'
        END AS fate
    FROM statement_records
    LEFT JOIN readable_document_records AS readable USING (object_key, record_index)
    LEFT JOIN keyed_records AS standing USING (object_key, record_index)
)
SELECT
    source_system,
    snapshot_date,
    count(DISTINCT object_key) AS document_count,
    count(fate) AS record_count,
    count(*) FILTER (fate = 'rejected') AS rejected_count,
    count(*) FILTER (fate = 'superseded') AS superseded_count,
    count(*) FILTER (fate = 'excluded') AS excluded_count,
    count(*) FILTER (fate = 'loaded') AS loaded_count,
    coalesce(sum(borrowers_obligation_usd) FILTER (fate = 'loaded'), 0) AS loaded_obligation_usd
FROM statement_documents
LEFT JOIN fates USING (object_key)
WHERE defect IS NULL
GROUP BY ALL
