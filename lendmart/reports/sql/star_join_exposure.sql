-- Quarter-end balances, joined to the loan and country dimensions.
SELECT
    year(month) AS year,
    quarter(month) AS quarter,
    dim_countries.region,
    income_group,
    dim_loans.loan_type,
    count(*) AS loan_count,
    count(DISTINCT (borrower, balances.country_code)) AS borrower_count,
    coalesce(sum(borrowers_obligation_usd), 0) AS obligation_usd,
    coalesce(sum(undisbursed_amount_usd), 0) AS undisbursed_usd
FROM balances
JOIN dim_loans USING (loan_id)
LEFT JOIN dim_countries USING (country_id)
WHERE month(month) IN (3, 6, 9, 12)
GROUP BY ALL
