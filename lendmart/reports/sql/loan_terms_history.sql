-- The unbroken runs of each loan's balances with the same terms.
WITH marked AS (
    SELECT
        *,
        (borrower, loan_status, interest_rate, closed_date_most_recent) AS terms,
        terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY loan_number ORDER BY month) AS is_start
    FROM balances
),
numbered AS (SELECT *, count_if(is_start) OVER (PARTITION BY loan_number ORDER BY month) AS version FROM marked)
SELECT
    loan_number,
    version,
    borrower,
    loan_status,
    interest_rate,
    closed_date_most_recent,
    min(end_of_period) AS valid_from,
    coalesce(lead(valid_from) OVER (PARTITION BY loan_number ORDER BY version) - 1, DATE '9999-12-31') AS valid_to,
    version = max(version) OVER (PARTITION BY loan_number) AS is_current,
    count(*) AS balance_count
FROM numbered
GROUP BY loan_number, version, borrower, loan_status, interest_rate, closed_date_most_recent
