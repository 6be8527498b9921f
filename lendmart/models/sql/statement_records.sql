-- The records of the sound statement documents, still as JSON.
SELECT
    object_key,
    source_system,
    snapshot_date,
    uploaded_at,
    unnest(range(len(loans))) AS record_index,
    unnest(loans) AS record
FROM statement_documents
WHERE defect IS NULL
