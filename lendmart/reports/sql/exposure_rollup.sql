-- Monthly exposure with subtotals.
SELECT
    month,
    3 - grouping(region) - grouping(country_code) - grouping(source_system) AS level,
    region,
    country_code,
    source_system,
    count(*) AS loan_count,
    count(DISTINCT project_id) AS project_count,
    coalesce(sum(borrowers_obligation_usd), 0) AS obligation_usd,
    coalesce(sum(undisbursed_amount_usd), 0) AS undisbursed_usd
FROM balances
GROUP BY month, ROLLUP (region, country_code, source_system)
