-- Monthly totals of the instruments that are no loans, each from its last record of the month.
WITH monthly AS (
    SELECT *, last_day(end_of_period) AS month
    FROM keyed_records
    WHERE NOT is_loan AND loan_number IS NOT NULL AND end_of_period IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loan_number, month ORDER BY end_of_period DESC, snapshot_date DESC, source_system DESC
    ) = 1
)
SELECT
    month,
    source_system,
    loan_type,
    count(*) AS instrument_count,
    coalesce(sum(original_principal_amount_usd), 0) AS principal_usd,
    coalesce(sum(disbursed_amount_usd), 0) AS disbursed_usd,
    coalesce(sum(undisbursed_amount_usd), 0) AS undisbursed_usd
FROM monthly
GROUP BY ALL
