-- Each borrower's current, dated facts of numbered loans, summed up through the dimensions.
SELECT
    facts.borrower_id,
    any_value(borrower) AS borrower,
    any_value(dim_borrowers.country_code) AS country_code,
    any_value(income_group) AS income_group,
    count(*) AS loan_count,
    min(balance_date) AS oldest_balance_date,
    coalesce(sum(borrowers_obligation_usd), 0) AS obligation_usd,
    coalesce(sum(borrowers_obligation_usd) FILTER (guarantor IS NOT NULL), 0) AS guaranteed_usd,
    coalesce(sum(original_principal_amount_usd), 0) AS principal_usd,
    sum(borrowers_obligation_usd::DECIMAL(30, 2) * greatest(last_repayment_date - balance_date, 0))
        FILTER (borrowers_obligation_usd > 0 AND last_repayment_date IS NOT NULL)
        / sum(borrowers_obligation_usd) FILTER (borrowers_obligation_usd > 0 AND last_repayment_date IS NOT NULL)
        AS remaining_days
FROM fact_loan_balances AS facts
JOIN dim_loans USING (loan_id)
LEFT JOIN dim_borrowers ON dim_borrowers.borrower_id = facts.borrower_id
LEFT JOIN dim_countries USING (country_id)
WHERE is_current AND balance_date IS NOT NULL AND loan_number IS NOT NULL
GROUP BY facts.borrower_id
