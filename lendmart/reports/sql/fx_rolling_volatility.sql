-- For each rate, the spread of the last 90 days' moves and the loss since the currency's peak.
SELECT
    currency,
    this.reported_date,
    count(earlier.move) FILTER (this.reported_date - earlier.reported_date < 90) AS move_count,
    stddev_samp(earlier.move) FILTER (this.reported_date - earlier.reported_date < 90) AS volatility,
    1 - min(earlier.fx_rate::DOUBLE / this.fx_rate::DOUBLE) AS drawdown
FROM rates AS this
JOIN rates AS earlier USING (currency)
WHERE earlier.reported_date <= this.reported_date
GROUP BY ALL
