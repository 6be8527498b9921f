-- The row count and control total of each table that a full build writes.
-- Reads standing_document_records as standing_records.
SELECT table_name, row_count, coalesce(total, 0)::DECIMAL(38, 8) AS control_total
FROM (
    SELECT 'staging.ibrd_snapshots', count(*), sum(borrowers_obligation_usd) FROM ibrd_snapshots
    UNION ALL SELECT 'staging.ida_snapshots', count(*), sum(borrowers_obligation_usd) FROM ida_snapshots
    UNION ALL SELECT 'staging.loan_history', count(*), sum(borrowers_obligation_usd) FROM loan_history
    UNION ALL SELECT 'marts.dim_loans', count(*), sum(original_principal_amount_usd) FROM dim_loans
    UNION ALL SELECT 'marts.fact_loan_balances', count(*), sum(borrowers_obligation_usd) FROM fact_loan_balances
) AS in_dollars(table_name, row_count, total)
UNION ALL SELECT 'staging.fx_rates', count(*), coalesce(sum(fx_rate), 0) FROM stage_fx_rates
UNION ALL SELECT 'marts.fact_fx_rates', count(*), coalesce(sum(fx_rate), 0) FROM fact_fx_rates
UNION ALL SELECT 'raw.countries', count(*), NULL FROM countries
UNION ALL SELECT 'raw.economies', count(*), NULL FROM economies
UNION ALL SELECT 'marts.dim_borrowers', count(*), NULL FROM dim_borrowers
UNION ALL SELECT 'marts.dim_countries', count(*), NULL FROM dim_countries
UNION ALL SELECT 'marts.dim_date', count(*), NULL FROM dim_date
