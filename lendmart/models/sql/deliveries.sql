-- Every typed record of both portfolios, once, under warehouse names.
SELECT DISTINCT
    'IBRD' AS source_system,
    * RENAME (
        borrowers_obligation AS borrowers_obligation_usd,
        cancelled_amount AS cancelled_amount_usd,
        disbursed_amount AS disbursed_amount_usd,
        due_3rd_party AS due_3rd_party_usd,
        due_to_ibrd AS due_to_bank_usd,
        exchange_adjustment AS exchange_adjustment_usd,
        loans_held AS loans_held_usd,
        original_principal_amount AS original_principal_amount_usd,
        repaid_3rd_party AS repaid_3rd_party_usd,
        repaid_to_ibrd AS repaid_to_bank_usd,
        sold_3rd_party AS sold_3rd_party_usd,
        undisbursed_amount AS undisbursed_amount_usd
    )
FROM ibrd_records
UNION ALL BY NAME
SELECT DISTINCT
    'IDA' AS source_system,
    left(credit_number, 4) AS loan_type,
    * RENAME (
        credit_number AS loan_number,
        credit_status AS loan_status,
        borrowers_obligation_us_ AS borrowers_obligation_usd,
        cancelled_amount_us_ AS cancelled_amount_usd,
        credits_held_us_ AS loans_held_usd,
        disbursed_amount_us_ AS disbursed_amount_usd,
        due_3rd_party_us_ AS due_3rd_party_usd,
        due_to_ida_us_ AS due_to_bank_usd,
        exchange_adjustment_us_ AS exchange_adjustment_usd,
        original_principal_amount_us_ AS original_principal_amount_usd,
        repaid_3rd_party_us_ AS repaid_3rd_party_usd,
        repaid_to_ida_us_ AS repaid_to_bank_usd,
        sold_3rd_party_us_ AS sold_3rd_party_usd,
        undisbursed_amount_us_ AS undisbursed_amount_usd
    )
FROM ida_records
