-- The balances that break an accounting identity.
WITH gaps AS (
    SELECT
        loan_number,
        month,
        borrowers_obligation_usd - due_to_bank_usd - due_3rd_party_usd - exchange_adjustment_usd AS obligation,
        loans_held_usd - due_to_bank_usd - undisbursed_amount_usd AS held,
        disbursed_amount_usd - original_principal_amount_usd AS over_disbursed,
        disbursed_flow
    FROM balance_flows
)
SELECT loan_number, month, 'obligation' AS rule, obligation AS gap_usd FROM gaps WHERE obligation != 0
UNION ALL SELECT loan_number, month, 'held', held FROM gaps WHERE held != 0
UNION ALL SELECT loan_number, month, 'over_disbursed', over_disbursed FROM gaps WHERE over_disbursed > 0
UNION ALL SELECT loan_number, month, 'disbursed_fell', disbursed_flow FROM gaps WHERE disbursed_flow < 0
