-- The rows of the loan history that hold on one day.
SELECT
    source_system,
    region,
    country_code,
    count(*) AS loan_count,
    coalesce(sum(borrowers_obligation_usd), 0) AS obligation_usd,
    coalesce(sum(undisbursed_amount_usd), 0) AS undisbursed_usd,
    min(end_of_period) AS oldest_period
FROM loan_history
WHERE DATE '2023-06-15' BETWEEN valid_from AND valid_to
GROUP BY ALL
