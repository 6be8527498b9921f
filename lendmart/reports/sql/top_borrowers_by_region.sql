-- The ten largest borrowers per month and region.
WITH debtors AS (
    SELECT
        month, region, borrower, country_code, count(*) AS loan_count, sum(borrowers_obligation_usd) AS obligation_usd
    FROM balances
    WHERE region IS NOT NULL AND borrower IS NOT NULL AND country_code IS NOT NULL
    GROUP BY ALL
    HAVING obligation_usd > 0
)
SELECT
    month,
    region,
    row_number() OVER (PARTITION BY month, region ORDER BY obligation_usd DESC, borrower, country_code)
        AS borrower_rank,
    borrower,
    country_code,
    loan_count,
    obligation_usd,
    obligation_usd::DOUBLE / sum(obligation_usd) OVER (PARTITION BY month, region) AS region_share
FROM debtors
QUALIFY borrower_rank <= 10
