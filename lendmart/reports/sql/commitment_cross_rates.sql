-- Monthly debt by committed and local currency, at the month's closing rates.
WITH debts AS (
    SELECT
        month,
        currency_of_commitment,
        currency AS local_currency,
        coalesce(sum(borrowers_obligation_usd), 0) AS obligation_usd
    FROM balances
    LEFT JOIN countries ON iso2_code = balances.country_code
    GROUP BY ALL
)
SELECT
    debts.*,
    obligation_usd::DOUBLE * promised.fx_rate AS obligation_committed,
    own.fx_rate::DOUBLE / promised.fx_rate::DOUBLE AS cross_rate
FROM debts
ASOF LEFT JOIN rates AS promised ON promised.currency = currency_of_commitment AND month >= promised.reported_date
ASOF LEFT JOIN rates AS own ON own.currency = local_currency AND month >= own.reported_date
