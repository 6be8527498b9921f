-- Every balance at the latest rate on or before its period end.
SELECT
    loan_number,
    month,
    end_of_period,
    countries.currency,
    reported_date AS rate_date,
    fx_rate,
    borrowers_obligation_usd AS obligation_usd,
    round(borrowers_obligation_usd::DECIMAL(22, 2) * fx_rate, 2) AS obligation_local
FROM balances
LEFT JOIN countries ON iso2_code = balances.country_code
ASOF LEFT JOIN rates ON rates.currency = countries.currency AND end_of_period >= reported_date
