-- The three worst of 48 past months' currency moves, applied to each income group's debt.
WITH scenarios AS (
    SELECT
        income_group,
        currency,
        borrowers_obligation_usd AS debt,
        unnest(generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS first_day
    FROM closing_balances
    JOIN countries ON iso2_code = closing_balances.country_code
),
losses AS (
    SELECT
        income_group,
        coalesce(sum(debt), 0) AS obligation_usd,
        coalesce(sum(debt * (later.fx_rate::DOUBLE / earlier.fx_rate::DOUBLE - 1)), 0) AS loss
    FROM scenarios
    ASOF LEFT JOIN rates AS earlier ON earlier.currency = scenarios.currency AND first_day > earlier.reported_date
    ASOF LEFT JOIN rates AS later ON later.currency = scenarios.currency AND last_day(first_day) >= later.reported_date
    GROUP BY income_group, first_day
    QUALIFY row_number() OVER (PARTITION BY income_group ORDER BY loss DESC) <= 3
)
SELECT income_group, obligation_usd, min(loss) AS var_usd, avg(loss) AS shortfall_usd FROM losses GROUP BY ALL
