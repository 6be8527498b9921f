-- The runs of six or more idle months.
WITH idle AS (
    SELECT
        this.*,
        date_diff('month', DATE '2000-01-01', this.month)
            - row_number() OVER (PARTITION BY this.loan_number ORDER BY this.month) AS run
    FROM balances AS this
    JOIN balances AS earlier ON earlier.loan_number = this.loan_number AND last_day(earlier.month + 1) = this.month
    WHERE this.effective_date_most_recent <= this.end_of_period
        AND this.undisbursed_amount_usd > 0
        AND this.disbursed_amount_usd = earlier.disbursed_amount_usd
)
SELECT
    loan_number,
    min(month) AS first_month,
    max(month) AS last_month,
    count(*) AS month_count,
    last(undisbursed_amount_usd ORDER BY month) AS undisbursed_usd,
    last(country_code ORDER BY month) AS country_code,
    last_month = (SELECT max(month) FROM balances) AS is_ongoing
FROM idle
GROUP BY loan_number, run
HAVING count(*) >= 6
