-- Three measures of how unevenly each portfolio's debt is spread over its borrowers.
WITH debtors AS (
    SELECT source_system, month, sum(borrowers_obligation_usd) AS debt
    FROM balances
    GROUP BY source_system, month, borrower, country_code
    HAVING debt > 0
),
ranked AS (
    SELECT
        *,
        debt::DOUBLE / sum(debt) OVER (PARTITION BY source_system, month) AS share,
        row_number() OVER downwards AS place,
        sum(debt) OVER downwards - debt * count(*) OVER downwards AS gaps_to_larger
    FROM debtors
    WINDOW downwards AS (PARTITION BY source_system, month ORDER BY debt DESC)
)
SELECT
    source_system,
    month,
    count(*) AS borrower_count,
    sum(debt) AS obligation_usd,
    sum(share * share) AS hhi,
    sum(share) FILTER (place <= 10) AS top10_share,
    sum(gaps_to_larger)::DOUBLE / (count(*) * sum(debt)) AS gini
FROM ranked
GROUP BY ALL
