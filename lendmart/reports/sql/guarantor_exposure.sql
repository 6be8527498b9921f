-- Each country's debt before and after guarantees from abroad.
WITH own AS (
    SELECT
        country_code,
        sum(borrowers_obligation_usd) AS direct,
        sum(borrowers_obligation_usd) FILTER (guarantor_country_code != country_code) AS passed_on
    FROM closing_balances
    WHERE country_code IS NOT NULL
    GROUP BY ALL
),
backed AS (
    SELECT guarantor_country_code, sum(borrowers_obligation_usd) AS taken_on
    FROM closing_balances
    WHERE guarantor_country_code != country_code
    GROUP BY ALL
)
SELECT
    coalesce(own.country_code, guarantor_country_code) AS country_code,
    coalesce(direct, 0) AS direct_usd,
    coalesce(passed_on, 0) AS transferred_out_usd,
    coalesce(taken_on, 0) AS transferred_in_usd,
    direct_usd - transferred_out_usd + transferred_in_usd AS ultimate_usd
FROM own
FULL JOIN backed ON own.country_code = guarantor_country_code
