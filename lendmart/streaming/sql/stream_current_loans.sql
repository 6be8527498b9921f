-- Reads standing_document_records as standing_records.
SELECT
    loan_number, source_system, end_of_period, snapshot_date, loan_status, borrower, country_code,
    borrowers_obligation_usd, undisbursed_amount_usd
FROM latest_balances
