-- The reporting month's loans per status, moved on month by month with the transition probabilities.
WITH RECURSIVE starts AS (
    SELECT source_system, status, sum(loans)::DOUBLE AS expected_loans
    FROM (
        SELECT source_system, upper(trim(loan_status, ' ')) AS status, (month = DATE '2024-12-31')::INT AS loans
        FROM balances
        WHERE loan_status IS NOT NULL
        UNION ALL
        SELECT source_system, from_status, 0 FROM loan_status_transitions
    )
    GROUP BY ALL
),
steps AS (
    SELECT source_system, from_status AS status, to_status, probability FROM loan_status_transitions
    UNION ALL
    SELECT source_system, status, status, (NOT EXISTS (
        FROM loan_status_transitions AS moves WHERE moves.source_system = starts.source_system AND from_status = status
    ))::INT
    FROM starts
),
mixes AS (
    SELECT source_system, 0 AS horizon, status, expected_loans FROM starts
    UNION ALL
    SELECT source_system, horizon + 1, to_status, sum(expected_loans * probability)
    FROM mixes
    JOIN steps USING (source_system, status)
    WHERE horizon < 36
    GROUP BY ALL
)
SELECT * FROM mixes WHERE horizon > 0
