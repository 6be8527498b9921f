-- From each country's opening to its closing debt, per month.
SELECT
    country_code,
    month,
    coalesce(sum(previous_obligation), 0) AS opening_usd,
    coalesce(sum(borrowers_obligation_usd) FILTER (previous_month IS NULL), 0) AS entered_usd,
    coalesce(sum(disbursed_flow), 0) AS disbursed_usd,
    coalesce(sum(repaid_to_bank_flow), 0) + coalesce(sum(repaid_3rd_party_flow), 0) AS repaid_usd,
    coalesce(sum(exchange_flow), 0) AS exchange_usd,
    coalesce(sum(borrowers_obligation_usd), 0) - opening_usd - entered_usd - disbursed_usd + repaid_usd - exchange_usd
        AS unexplained_usd,
    coalesce(sum(borrowers_obligation_usd), 0) AS closing_usd
FROM balance_flows
GROUP BY country_code, month
