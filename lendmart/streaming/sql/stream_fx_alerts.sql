-- The rates that lie more than five percent from their currency's previous one.
SELECT * EXCLUDE (move), fx_rate::DOUBLE / previous_rate::DOUBLE - 1 AS change
FROM rates
WHERE fx_rate NOT BETWEEN previous_rate::DECIMAL(20, 8) * 0.95 AND previous_rate::DECIMAL(20, 8) * 1.05
