-- The standing records that are loans, each with the next period end of its loan.
SELECT
    *,
    lead(end_of_period) OVER (
        PARTITION BY loan_number ORDER BY end_of_period NULLS LAST, snapshot_date, source_system
    ) AS next_period
FROM keyed_records
WHERE is_loan
