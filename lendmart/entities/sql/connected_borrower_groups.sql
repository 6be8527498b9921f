-- Each borrower with the smallest one that it reaches through shared loans and projects.
WITH RECURSIVE named AS (
    SELECT DISTINCT borrower_id, borrower, country_code, loan_number, project_id
    FROM loan_rows
    WHERE borrower IS NOT NULL AND country_code IS NOT NULL
),
links AS (
    SELECT a.borrower_id, b.borrower_id AS neighbour FROM named AS a JOIN named AS b USING (loan_number)
    UNION
    SELECT a.borrower_id, b.borrower_id FROM named AS a JOIN named AS b USING (project_id)
),
reached AS (
    SELECT borrower_id, borrower_id AS origin FROM named
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (borrower_id) WHERE origin < neighbour
),
members AS (SELECT borrower_id, min(origin) AS group_id FROM reached GROUP BY ALL),
debts AS (SELECT borrower_id, sum(borrowers_obligation_usd) AS debt FROM closing_balances GROUP BY ALL)
SELECT
    borrower_id,
    borrower,
    country_code,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(debt) OVER (PARTITION BY group_id), 0) AS group_obligation_usd
FROM dim_borrowers
JOIN members USING (borrower_id)
LEFT JOIN debts USING (borrower_id)
