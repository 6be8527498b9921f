-- The debt-weighted interest rate per month and instrument.
WITH owing AS (
    SELECT *, if(interest_rate != 0, borrowers_obligation_usd::DOUBLE, NULL) AS weight
    FROM balances
    WHERE borrowers_obligation_usd > 0
)
SELECT
    month,
    source_system,
    loan_type,
    count(*) AS loan_count,
    sum(borrowers_obligation_usd) AS obligation_usd,
    sum(weight * interest_rate) / sum(weight) AS weighted_rate,
    coalesce(sum(weight), 0) / sum(borrowers_obligation_usd) AS priced_share
FROM owing
GROUP BY ALL
