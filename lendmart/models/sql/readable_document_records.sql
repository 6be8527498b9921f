-- The statement records without an unreadable value, typed and under warehouse names.
WITH readable AS (
    SELECT
        *,
        lower(source_system) AS bank,
        if(source_system = 'IDA', 'credit', 'loan') AS noun,
        if(source_system = 'IDA', '_us_', '') AS suffix
    FROM statement_records
    ANTI JOIN (SELECT * FROM statement_values WHERE reason IS NOT NULL) USING (object_key, record_index)
)
SELECT
    object_key,
    record_index,
    source_system,
    snapshot_date,
    uploaded_at,
    record ->> (noun || '_number') AS loan_number,
    record ->> (noun || '_status') AS loan_status,
    if(source_system = 'IDA', left(loan_number, 4), record ->> 'loan_type') AS loan_type,
    record ->> 'borrower' AS borrower,
    record ->> 'country' AS country,
    record ->> 'country_code' AS country_code,
    record ->> 'currency_of_commitment' AS currency_of_commitment,
    record ->> 'guarantor' AS guarantor,
    record ->> 'guarantor_country_code' AS guarantor_country_code,
    record ->> 'project_id' AS project_id,
    record ->> 'project_name' AS project_name,
    record ->> 'region' AS region,
    try_cast(left(record ->> 'agreement_signing_date', 10) AS DATE) AS agreement_signing_date,
    try_cast(left(record ->> 'board_approval_date', 10) AS DATE) AS board_approval_date,
    try_cast(left(record ->> 'closed_date_most_recent', 10) AS DATE) AS closed_date_most_recent,
    try_cast(left(record ->> 'effective_date_most_recent', 10) AS DATE) AS effective_date_most_recent,
    try_cast(left(record ->> 'end_of_period', 10) AS DATE) AS end_of_period,
    try_cast(left(record ->> 'first_repayment_date', 10) AS DATE) AS first_repayment_date,
    try_cast(left(record ->> 'last_disbursement_date', 10) AS DATE) AS last_disbursement_date,
    try_cast(left(record ->> 'last_repayment_date', 10) AS DATE) AS last_repayment_date,
    try_cast(record ->> 'interest_rate' AS DECIMAL(4, 2)) AS interest_rate,
    try_cast(record ->> 'service_charge_rate' AS DECIMAL(4, 2)) AS service_charge_rate,
    try_cast(record ->> ('borrowers_obligation' || suffix) AS DECIMAL(12, 2)) AS borrowers_obligation_usd,
    try_cast(record ->> ('cancelled_amount' || suffix) AS DECIMAL(12, 2)) AS cancelled_amount_usd,
    try_cast(record ->> ('disbursed_amount' || suffix) AS DECIMAL(12, 2)) AS disbursed_amount_usd,
    try_cast(record ->> ('due_3rd_party' || suffix) AS DECIMAL(12, 2)) AS due_3rd_party_usd,
    try_cast(record ->> ('due_to_' || bank || suffix) AS DECIMAL(12, 2)) AS due_to_bank_usd,
    try_cast(record ->> ('exchange_adjustment' || suffix) AS DECIMAL(12, 2)) AS exchange_adjustment_usd,
    try_cast(record ->> (noun || 's_held' || suffix) AS DECIMAL(12, 2)) AS loans_held_usd,
    try_cast(record ->> ('original_principal_amount' || suffix) AS DECIMAL(12, 2)) AS original_principal_amount_usd,
    try_cast(record ->> ('repaid_3rd_party' || suffix) AS DECIMAL(12, 2)) AS repaid_3rd_party_usd,
    try_cast(record ->> ('repaid_to_' || bank || suffix) AS DECIMAL(12, 2)) AS repaid_to_bank_usd,
    try_cast(record ->> ('sold_3rd_party' || suffix) AS DECIMAL(12, 2)) AS sold_3rd_party_usd,
    try_cast(record ->> ('undisbursed_amount' || suffix) AS DECIMAL(12, 2)) AS undisbursed_amount_usd
FROM readable
