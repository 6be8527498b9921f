-- Disbursements less repayments per fiscal year (July to June), portfolio and region.
SELECT
    year(month) + (month(month) >= 7)::INT AS fiscal_year,
    source_system,
    region,
    count(DISTINCT month) AS month_count,
    coalesce(sum(disbursed_flow), 0) AS disbursed_usd,
    coalesce(sum(repaid_to_bank_flow), 0) + coalesce(sum(repaid_3rd_party_flow), 0) AS repaid_usd,
    disbursed_usd - repaid_usd AS net_flow_usd
FROM balance_flows
GROUP BY fiscal_year, source_system, region
