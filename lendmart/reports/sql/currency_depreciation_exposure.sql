-- Each country's debt times its currency's depreciation over the reporting year.
WITH debts AS (
    SELECT country_code, coalesce(sum(borrowers_obligation_usd), 0) AS obligation_usd FROM closing_balances GROUP BY ALL
),
moves AS (
    SELECT
        currency,
        arg_max(fx_rate, reported_date) FILTER (reported_date <= DATE '2023-12-31') AS start_rate,
        arg_max(fx_rate, reported_date) FILTER (reported_date <= DATE '2024-12-31') AS end_rate
    FROM rates
    GROUP BY ALL
)
SELECT
    debts.country_code,
    currency,
    obligation_usd,
    start_rate,
    end_rate,
    end_rate::DOUBLE / start_rate::DOUBLE - 1 AS depreciation,
    obligation_usd * depreciation AS exposure_usd
FROM debts
LEFT JOIN countries ON iso2_code = debts.country_code
LEFT JOIN moves USING (currency)
