-- Each numbered loan's last dated row of every month.
SELECT *, last_day(end_of_period) AS month
FROM loan_rows
WHERE loan_number IS NOT NULL AND end_of_period IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY loan_number, month ORDER BY end_of_period DESC, snapshot_date DESC, source_system DESC
) = 1
