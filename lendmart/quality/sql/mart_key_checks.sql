-- Whether each mart's key is filled and unique, and each reference finds its row. Countries and days only warn.
WITH own AS (
    SELECT 'dim_borrowers' AS table_name, 'borrower_id' AS column_name, borrower_id AS id FROM dim_borrowers
    UNION ALL SELECT 'dim_countries', 'country_id', country_id FROM dim_countries
    UNION ALL SELECT 'dim_date', 'calendar_date', calendar_date FROM dim_date
    UNION ALL SELECT 'dim_loans', 'loan_id', loan_id FROM dim_loans
    UNION ALL SELECT 'fact_fx_rates', 'fx_rate_id', fx_rate_id FROM fact_fx_rates
    UNION ALL SELECT 'fact_loan_balances', 'loan_date_id', source_system || loan_date_id FROM fact_loan_balances
),
pointing AS (
    SELECT 'dim_loans' AS table_name, 'borrower_id' AS column_name, borrower_id AS id FROM dim_loans
    UNION ALL SELECT 'fact_fx_rates', 'reported_date', reported_date FROM fact_fx_rates
    UNION ALL SELECT 'fact_loan_balances', 'balance_date', balance_date FROM fact_loan_balances
    UNION ALL SELECT 'fact_loan_balances', 'borrower_id', borrower_id FROM fact_loan_balances
    UNION ALL SELECT 'fact_loan_balances', 'country_id', country_id FROM fact_loan_balances
    UNION ALL SELECT 'fact_loan_balances', 'loan_id', loan_id FROM fact_loan_balances
),
keyed(table_name, column_name) AS (
    VALUES ('dim_borrowers', 'borrower_id'), ('dim_countries', 'country_id'), ('dim_date', 'calendar_date'),
        ('dim_loans', 'loan_id'), ('fact_fx_rates', 'fx_rate_id'), ('fact_loan_balances', 'loan_date_id')
),
related(table_name, column_name, target) AS (
    VALUES ('dim_loans', 'borrower_id', 'dim_borrowers'), ('fact_fx_rates', 'reported_date', 'dim_date'),
        ('fact_loan_balances', 'balance_date', 'dim_date'), ('fact_loan_balances', 'borrower_id', 'dim_borrowers'),
        ('fact_loan_balances', 'country_id', 'dim_countries'), ('fact_loan_balances', 'loan_id', 'dim_loans')
),
held AS (SELECT table_name, id, count(*) AS holders FROM own GROUP BY ALL),
counted(table_name, column_name, check_name, checked_count, failed_count, severity) AS (
    SELECT table_name, column_name, 'not_null', sum(holders), sum(holders) FILTER (id IS NULL), 'fail'
    FROM keyed LEFT JOIN held USING (table_name) GROUP BY 1, 2
    UNION ALL
    SELECT table_name, column_name, 'unique', sum(holders), sum(holders) FILTER (holders > 1), 'fail'
    FROM keyed LEFT JOIN (FROM held WHERE id IS NOT NULL) USING (table_name) GROUP BY 1, 2
    UNION ALL
    SELECT
        related.table_name, column_name, 'relationship', count(pointing.id), count(pointing.id) - count(holders),
        if(target IN ('dim_countries', 'dim_date'), 'warn', 'fail')
    FROM related
    LEFT JOIN pointing USING (table_name, column_name)
    LEFT JOIN held ON held.table_name = target AND held.id = pointing.id
    GROUP BY 1, 2, target
)
SELECT
    table_name,
    column_name,
    check_name,
    coalesce(checked_count, 0)::BIGINT AS checked_count,
    coalesce(failed_count, 0)::BIGINT AS failed_count,
    if(failed_count > 0, severity, 'pass') AS status
FROM counted
