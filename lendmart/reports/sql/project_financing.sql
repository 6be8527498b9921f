-- Each project's loans in the reporting month.
SELECT
    project_id,
    arg_min(project_name, loan_number) FILTER (project_name IS NOT NULL) AS project_name,
    count(*) AS loan_count,
    count(DISTINCT country_code) AS country_count,
    coalesce(sum(original_principal_amount_usd) FILTER (source_system = 'IBRD'), 0) AS ibrd_principal_usd,
    coalesce(sum(original_principal_amount_usd) FILTER (source_system = 'IDA'), 0) AS ida_principal_usd,
    coalesce(sum(disbursed_amount_usd), 0) AS disbursed_usd,
    count(DISTINCT source_system) = 2 AS is_blended,
    min(board_approval_date) AS first_approval
FROM closing_balances
WHERE project_id IS NOT NULL
GROUP BY project_id
