-- The terms in every loan row, and whether it is its loan's latest.
SELECT
    loan_id, borrower_id, loan_number, agreement_signing_date, board_approval_date, original_principal_amount_usd,
    cancelled_amount_usd, closed_date_most_recent, currency_of_commitment, effective_date_most_recent,
    exchange_adjustment_usd, first_repayment_date, guarantor, guarantor_country_code, interest_rate,
    last_disbursement_date, last_repayment_date, loan_status, loan_type, project_id, project_name,
    row_number() OVER (
        PARTITION BY loan_number ORDER BY end_of_period DESC NULLS LAST, snapshot_date DESC, source_system DESC
    ) = 1 AS is_latest
FROM loan_rows
