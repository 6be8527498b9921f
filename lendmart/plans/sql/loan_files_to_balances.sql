-- Reads files_after_landing as statement_files.
-- Reads standing_document_records as standing_records.
SELECT * FROM fact_loan_balances
