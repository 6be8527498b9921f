-- The documents' last readable record per portfolio, loan and snapshot.
SELECT *
FROM readable_document_records
QUALIFY row_number() OVER (
    PARTITION BY source_system, loan_number, snapshot_date
    ORDER BY uploaded_at DESC, object_key DESC, record_index DESC
) = 1
