-- The drawn share of principal by approval year and age.
SELECT
    source_system,
    year(board_approval_date) AS approval_year,
    date_diff('month', board_approval_date, month) AS age_months,
    count(*) AS loan_count,
    sum(disbursed_amount_usd)::DOUBLE / sum(original_principal_amount_usd) AS disbursed_share,
    median(disbursed_amount_usd::DOUBLE / original_principal_amount_usd) AS median_share
FROM balances
WHERE disbursed_amount_usd IS NOT NULL AND original_principal_amount_usd > 0 AND age_months >= 0
GROUP BY ALL
