-- The standing records that were uploaded in March 2025, each beside the one that stands without that month's uploads.
WITH remaining AS (
    FROM readable_document_records
    WHERE uploaded_at NOT BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
    QUALIFY row_number() OVER (
        PARTITION BY source_system, loan_number, snapshot_date
        ORDER BY uploaded_at DESC, object_key DESC, record_index DESC
    ) = 1
)
SELECT
    stood.source_system,
    stood.loan_number,
    stood.snapshot_date,
    if(stands.object_key IS NULL, 'removed', 'restored') AS action,
    stood.object_key AS old_object_key,
    stood.borrowers_obligation_usd AS old_obligation_usd,
    stands.object_key AS new_object_key,
    stands.borrowers_obligation_usd AS new_obligation_usd
FROM standing_document_records AS stood
LEFT JOIN remaining AS stands
    ON stands.source_system = stood.source_system
    AND stands.loan_number IS NOT DISTINCT FROM stood.loan_number
    AND stands.snapshot_date = stood.snapshot_date
WHERE stood.uploaded_at BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
