-- The countries that each country reaches along guarantees. No shortest chain is longer than there are countries.
WITH RECURSIVE links AS (
    SELECT country_code, guarantor_country_code AS backer_code, sum(borrowers_obligation_usd) AS debt
    FROM closing_balances
    WHERE borrowers_obligation_usd > 0 AND country_code != guarantor_country_code
    GROUP BY ALL
),
walks AS (
    SELECT country_code, backer_code, 1 AS steps FROM links
    UNION
    SELECT walks.country_code, links.backer_code, steps + 1
    FROM walks
    JOIN links ON links.country_code = walks.backer_code
    WHERE steps < (SELECT count(DISTINCT country_code) FROM links)
),
chains AS (
    SELECT country_code, backer_code, min(steps) AS hops FROM walks WHERE country_code != backer_code GROUP BY ALL
)
SELECT
    chains.*,
    EXISTS (
        FROM chains AS back WHERE back.country_code = chains.backer_code AND back.backer_code = chains.country_code
    ) AS is_mutual,
    coalesce(debt, 0) AS direct_usd
FROM chains
LEFT JOIN links USING (country_code, backer_code)
