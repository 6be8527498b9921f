-- Monthly totals from the uploads up to the knowledge day, beside those from all uploads.
WITH standing_then AS (
    FROM deliveries
    WHERE uploaded_at <= DATE '2024-01-31'
    QUALIFY row_number() OVER (
        PARTITION BY source_system, loan_number, snapshot_date ORDER BY uploaded_at DESC, record_id DESC
    ) = 1
),
known AS (
    SELECT *, last_day(end_of_period) AS month
    FROM standing_then
    WHERE loan_number IS NOT NULL
        AND if(source_system = 'IBRD', loan_type NOT IN ('GURB', 'GURF'), loan_type NOT SIMILAR TO 'IDA[BGDHE]')
    QUALIFY row_number() OVER (
        PARTITION BY loan_number, month ORDER BY end_of_period DESC, snapshot_date DESC, source_system DESC
    ) = 1
)
SELECT
    source_system,
    month,
    count(known.snapshot_date) AS known_count,
    count(balances.snapshot_date) AS final_count,
    coalesce(sum(known.borrowers_obligation_usd), 0) AS known_usd,
    coalesce(sum(balances.borrowers_obligation_usd), 0) AS final_usd,
    count(*) FILTER (
        known.snapshot_date IS NOT NULL
        AND balances.snapshot_date IS NOT NULL
        AND known.borrowers_obligation_usd IS DISTINCT FROM balances.borrowers_obligation_usd
    ) AS restated_count
FROM known
FULL JOIN balances USING (source_system, month, loan_number)
WHERE month <= DATE '2023-12-31'
GROUP BY ALL
