-- The balances with their changes since the loan's previous one.
SELECT
    *,
    lag(month) OVER loan AS previous_month,
    lag(borrowers_obligation_usd) OVER loan AS previous_obligation,
    disbursed_amount_usd - lag(disbursed_amount_usd) OVER loan AS disbursed_flow,
    repaid_to_bank_usd - lag(repaid_to_bank_usd) OVER loan AS repaid_to_bank_flow,
    repaid_3rd_party_usd - lag(repaid_3rd_party_usd) OVER loan AS repaid_3rd_party_flow,
    exchange_adjustment_usd - lag(exchange_adjustment_usd) OVER loan AS exchange_flow
FROM balances
WINDOW loan AS (PARTITION BY loan_number ORDER BY month)
