-- The borrower of every loan row.
SELECT borrower_id, borrower, country_code FROM loan_rows
