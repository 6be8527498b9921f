-- Each income group's monthly repayments against its debt.
SELECT
    income_group,
    month,
    count(*) AS loan_count,
    coalesce(sum(repaid_to_bank_flow), 0) + coalesce(sum(repaid_3rd_party_flow), 0) AS repaid_usd,
    coalesce(sum(borrowers_obligation_usd), 0) AS obligation_usd,
    repaid_usd::DOUBLE / nullif(obligation_usd, 0) AS burden
FROM balance_flows
LEFT JOIN countries ON iso2_code = balance_flows.country_code
GROUP BY income_group, month
