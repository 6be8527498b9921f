-- Each loan's yearly factor, found by halving an interval of its logarithm sixty times.
WITH RECURSIVE spans AS (
    SELECT *, lead(end_of_period) OVER (PARTITION BY loan_number ORDER BY month) AS next_end FROM balances
),
periods AS (
    SELECT
        loan_number,
        borrowers_obligation_usd::DOUBLE * earlier.fx_rate AS opening,
        borrowers_obligation_usd::DOUBLE * later.fx_rate AS closing,
        (next_end - end_of_period) / 365 AS years
    FROM spans
    JOIN countries ON iso2_code = spans.country_code
    ASOF JOIN rates AS earlier ON earlier.currency = countries.currency AND end_of_period >= earlier.reported_date
    ASOF JOIN rates AS later ON later.currency = countries.currency AND next_end >= later.reported_date
    WHERE borrowers_obligation_usd > 0
),
guesses AS (
    SELECT loan_number, count(*) AS period_count, 0::DOUBLE AS rate, 0 AS step FROM periods GROUP BY loan_number
    UNION ALL
    SELECT
        loan_number,
        period_count,
        rate + sign(sum(closing - opening * exp(rate * years))) * 2 ** (8 - step),
        step + 1
    FROM guesses
    JOIN periods USING (loan_number)
    WHERE step < 60
    GROUP BY loan_number, period_count, rate, step
)
SELECT loan_number, period_count, exp(rate) AS annual_factor FROM guesses WHERE step = 60
