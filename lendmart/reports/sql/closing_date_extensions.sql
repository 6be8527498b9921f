-- The balances whose closing date is later than that of every earlier balance of their loan.
SELECT
    loan_number,
    this.month,
    row_number() OVER (PARTITION BY loan_number ORDER BY this.month) AS extension,
    max(earlier.closed_date_most_recent) AS old_closing_date,
    this.closed_date_most_recent AS new_closing_date,
    new_closing_date - old_closing_date AS added_days,
    this.undisbursed_amount_usd AS undisbursed_usd,
    this.country_code
FROM balances AS this
JOIN balances AS earlier USING (loan_number)
WHERE earlier.month < this.month
GROUP BY loan_number, this.month, this.closed_date_most_recent, this.undisbursed_amount_usd, this.country_code
HAVING new_closing_date > old_closing_date
