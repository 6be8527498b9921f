-- Reads standing_document_records as standing_records.
SELECT
    month,
    source_system,
    country_code,
    count(*) AS loan_count,
    coalesce(sum(borrowers_obligation_usd), 0) AS obligation_usd,
    coalesce(sum(undisbursed_amount_usd), 0) AS undisbursed_usd
FROM balances
GROUP BY ALL
