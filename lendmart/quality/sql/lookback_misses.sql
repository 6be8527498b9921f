-- The documents' records from before the lookback that the typed records lack or hold in an older version.
SELECT
    late.source_system,
    late.loan_number,
    late.snapshot_date,
    if(target.uploaded_at IS NULL, 'missing', 'stale') AS kind,
    late.object_key,
    late.uploaded_at,
    target.uploaded_at AS target_uploaded_at
FROM standing_document_records AS late
JOIN lookback_cutoffs USING (source_system)
LEFT JOIN standing_deliveries AS target
    ON target.source_system = late.source_system
    AND target.loan_number IS NOT DISTINCT FROM late.loan_number
    AND target.snapshot_date = late.snapshot_date
WHERE late.uploaded_at <= cutoff AND coalesce(target.uploaded_at < late.uploaded_at, true)
