-- Each portfolio's disbursements by month.
WITH monthly AS (
    SELECT
        source_system,
        month,
        count(*) AS loan_count,
        coalesce(sum(disbursed_amount_usd), 0) AS disbursed_usd,
        coalesce(sum(disbursed_flow), 0) AS new_disbursed_usd
    FROM balance_flows
    GROUP BY ALL
)
SELECT
    source_system,
    this.month,
    this.loan_count,
    this.disbursed_usd,
    max(this.disbursed_usd - other.disbursed_usd) FILTER (date_diff('month', other.month, this.month) = 1)
        AS change_usd,
    this.new_disbursed_usd,
    sum(other.new_disbursed_usd) AS trailing_year_usd
FROM monthly AS this
JOIN monthly AS other USING (source_system)
WHERE date_diff('month', other.month, this.month) BETWEEN 0 AND 11
GROUP BY ALL
