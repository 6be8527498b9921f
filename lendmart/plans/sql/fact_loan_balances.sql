-- The amounts of every loan row, with the keys of its dimensions.
SELECT
    loan_snapshot_id AS loan_date_id, loan_id, borrower_id, country_id, end_of_period AS balance_date,
    borrowers_obligation_usd, interest_rate, cancelled_amount_usd, disbursed_amount_usd, undisbursed_amount_usd,
    loans_held_usd, due_3rd_party_usd, due_to_bank_usd, exchange_adjustment_usd, loan_status, repaid_3rd_party_usd,
    repaid_to_bank_usd, source_system, next_period IS NULL AS is_current
FROM loan_rows
