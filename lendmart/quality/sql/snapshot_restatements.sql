-- The loan snapshots that were delivered in several versions.
SELECT
    source_system,
    loan_number,
    snapshot_date,
    count(*) AS version_count,
    min(uploaded_at) AS first_uploaded_at,
    max(uploaded_at) AS last_uploaded_at,
    last(borrowers_obligation_usd ORDER BY uploaded_at, record_id)
        - first(borrowers_obligation_usd ORDER BY uploaded_at, record_id) AS obligation_change_usd,
    last(disbursed_amount_usd ORDER BY uploaded_at, record_id)
        - first(disbursed_amount_usd ORDER BY uploaded_at, record_id) AS disbursed_change_usd
FROM deliveries
WHERE loan_number IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
