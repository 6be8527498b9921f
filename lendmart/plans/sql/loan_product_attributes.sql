-- Each numbered loan's product line and fiscal year of approval, and how the rates of its balances behave.
WITH latest AS (
    FROM loan_rows
    WHERE loan_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY loan_number ORDER BY end_of_period DESC NULLS LAST, snapshot_date DESC, source_system DESC
    ) = 1
),
shown AS (
    SELECT loan_number, list(DISTINCT interest_rate) AS seen FROM balances WHERE interest_rate IS NOT NULL GROUP BY ALL
)
SELECT
    loan_id,
    loan_number,
    loan_type,
    CASE
        WHEN source_system = 'IDA' THEN 'Credit'
        WHEN loan_type = 'NPL' THEN 'Non-Pool Loan'
        WHEN loan_type = 'CPL' THEN 'Currency Pool Loan'
        WHEN loan_type IN ('SCPD', 'SCPM', 'SCPY') THEN 'Single Currency Pool Loan'
        WHEN loan_type = 'SCL' THEN 'Single Currency Loan'
        WHEN loan_type = 'FSL' THEN 'Fixed Spread Loan'
        WHEN loan_type = 'BLNR' THEN 'Regular B-Loan'
        WHEN loan_type = 'BLNC' THEN 'Contingency B Loan'
        WHEN loan_type = 'GUBF' THEN 'Guarantee Facility'
    END AS product_line,
    CASE WHEN 0 IN seen THEN 'multiple' WHEN len(seen) > 1 THEN 'variable' WHEN len(seen) = 1 THEN 'fixed' END
        AS interest_rate_type,
    (year(board_approval_date) + (month(board_approval_date) >= 7)::INT)::INT AS approval_fiscal_year
FROM latest
LEFT JOIN shown USING (loan_number)
