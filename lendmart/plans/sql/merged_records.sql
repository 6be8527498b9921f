-- The typed records, overwritten and extended by the documents uploaded within the lookback.
SELECT *
FROM (
    SELECT *, false AS is_increment FROM standing_deliveries
    UNION ALL BY NAME
    SELECT *, true AS is_increment
    FROM standing_document_records
    LEFT JOIN lookback_cutoffs USING (source_system)
    WHERE cutoff IS NULL OR uploaded_at > cutoff
)
QUALIFY row_number() OVER (PARTITION BY source_system, loan_number, snapshot_date ORDER BY is_increment DESC) = 1
