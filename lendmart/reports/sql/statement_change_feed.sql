-- Each month's balances against those of the calendar month before.
WITH earlier AS (SELECT * REPLACE (last_day(month + 1) AS month) FROM balances),
compared AS (
    SELECT
        loan_number,
        month,
        CASE WHEN earlier.loan_id IS NULL THEN 'added' WHEN later.loan_id IS NULL THEN 'removed' ELSE 'changed' END
            AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(
            ',',
            if(earlier.borrower IS DISTINCT FROM later.borrower, 'borrower', NULL),
            if(earlier.borrowers_obligation_usd IS DISTINCT FROM later.borrowers_obligation_usd,
                'borrowers_obligation_usd', NULL),
            if(earlier.cancelled_amount_usd IS DISTINCT FROM later.cancelled_amount_usd, 'cancelled_amount_usd', NULL),
            if(earlier.disbursed_amount_usd IS DISTINCT FROM later.disbursed_amount_usd, 'disbursed_amount_usd', NULL),
            if(earlier.interest_rate IS DISTINCT FROM later.interest_rate, 'interest_rate', NULL),
            if(earlier.loan_status IS DISTINCT FROM later.loan_status, 'loan_status', NULL)
        ) END AS changed_fields,
        earlier.borrowers_obligation_usd AS old_obligation_usd,
        later.borrowers_obligation_usd AS new_obligation_usd
    FROM earlier
    FULL JOIN balances AS later USING (loan_number, month)
)
SELECT *
FROM compared
WHERE month > (SELECT min(month) FROM balances)
    AND month <= (SELECT max(month) FROM balances)
    AND changed_fields IS DISTINCT FROM ''
