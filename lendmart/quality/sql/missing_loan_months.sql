-- The runs of months without a balance, each named by the balance before it.
WITH expected AS (
    SELECT
        loan_number,
        last_day(unnest(generate_series(
            date_trunc('month', min(month)), (SELECT max(month) FROM balances), INTERVAL 1 MONTH
        ))) AS month
    FROM balances
    GROUP BY loan_number
)
SELECT
    expected.loan_number,
    min(expected.month) AS first_missing,
    max(expected.month) AS last_missing,
    count(*) AS month_count,
    last_missing = (SELECT max(month) FROM balances) AS is_open,
    borrowers_obligation_usd AS last_obligation_usd
FROM expected
ASOF JOIN balances ON expected.loan_number = balances.loan_number AND expected.month >= balances.month
WHERE expected.month != balances.month
GROUP BY expected.loan_number, balances.month, borrowers_obligation_usd
