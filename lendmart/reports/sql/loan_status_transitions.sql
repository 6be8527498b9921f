-- The statuses of each loan in consecutive calendar months.
SELECT *, transition_count / sum(transition_count) OVER (PARTITION BY source_system, from_status) AS probability
FROM (
    SELECT
        later.source_system,
        upper(trim(earlier.loan_status, ' ')) AS from_status,
        upper(trim(later.loan_status, ' ')) AS to_status,
        count(*) AS transition_count,
        coalesce(sum(earlier.borrowers_obligation_usd), 0) AS obligation_usd
    FROM balances AS earlier
    JOIN balances AS later ON later.loan_number = earlier.loan_number AND later.month = last_day(earlier.month + 1)
    WHERE earlier.loan_status IS NOT NULL AND later.loan_status IS NOT NULL
    GROUP BY ALL
)
