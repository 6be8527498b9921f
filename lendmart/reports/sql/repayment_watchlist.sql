-- The balances that repaid nothing since twelve months before, although instalments were due.
WITH owing AS (
    SELECT *, due_to_bank_usd::DOUBLE / sum(due_to_bank_usd) OVER (PARTITION BY month, country_code) AS country_share
    FROM balances
    WHERE due_to_bank_usd > 0
)
SELECT loan_number, this.month, this.country_code, this.borrower, this.due_to_bank_usd, this.country_share
FROM owing AS this
JOIN owing AS earlier USING (loan_number)
WHERE date_diff('month', earlier.month, this.month) = 12
    AND this.first_repayment_date <= earlier.month
    AND this.repaid_to_bank_usd <= earlier.repaid_to_bank_usd
