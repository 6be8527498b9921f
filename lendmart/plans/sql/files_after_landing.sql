-- The statement files that are in the store once the downloaded ones have landed.
SELECT object_key, feed, content FROM landed_files WHERE origin = 'loan_documents'
UNION ALL
SELECT
    object_key,
    lower(source_system),
    json_object('snapshot_date', snapshot_date, 'uploaded_at', '2025-06-20', 'loans', try_cast(body AS JSON))
FROM land_loan_files
JOIN loan_files USING (file_name)
WHERE status = 'landed'
