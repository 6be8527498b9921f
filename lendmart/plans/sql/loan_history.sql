-- Each loan row with the days on which it holds.
SELECT
    loan_snapshot_id, agreement_signing_date, board_approval_date, borrower, borrowers_obligation_usd,
    cancelled_amount_usd, closed_date_most_recent, country, country_code, currency_of_commitment,
    disbursed_amount_usd, undisbursed_amount_usd, due_3rd_party_usd, due_to_bank_usd, effective_date_most_recent,
    exchange_adjustment_usd, first_repayment_date, guarantor, guarantor_country_code, interest_rate,
    last_disbursement_date, last_repayment_date, loan_number, loan_status, loan_type, loans_held_usd,
    original_principal_amount_usd, project_id, project_name, region, repaid_3rd_party_usd, repaid_to_bank_usd,
    source_system, end_of_period,
    end_of_period AS valid_from,
    coalesce(next_period - 1, DATE '9999-12-31') AS valid_to,
    next_period IS NULL AS is_current
FROM loan_rows
