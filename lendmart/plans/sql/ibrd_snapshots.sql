-- The standing IBRD records under the names of their staging table.
SELECT
    loan_snapshot_id, agreement_signing_date, board_approval_date, borrower, borrowers_obligation_usd,
    cancelled_amount_usd, closed_date_most_recent, country, country_code, currency_of_commitment,
    disbursed_amount_usd, due_3rd_party_usd, due_to_bank_usd AS due_to_ibrd_usd, effective_date_most_recent,
    end_of_period, exchange_adjustment_usd, first_repayment_date, guarantor, guarantor_country_code, interest_rate,
    last_disbursement_date, last_repayment_date, loan_number, loan_status, loan_type, loans_held_usd,
    original_principal_amount_usd, project_id, project_name, region, repaid_3rd_party_usd,
    repaid_to_bank_usd AS repaid_to_ibrd_usd, sold_3rd_party_usd, undisbursed_amount_usd, snapshot_date, uploaded_at
FROM keyed_records
WHERE source_system = 'IBRD'
