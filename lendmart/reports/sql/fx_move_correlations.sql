-- The correlation of every two currencies over the moves that they share.
SELECT
    a.currency AS currency_a,
    b.currency AS currency_b,
    count(*) AS move_count,
    CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END AS correlation
FROM rates AS a
JOIN rates AS b USING (previous_date, reported_date)
WHERE a.currency < b.currency
GROUP BY ALL
HAVING count(*) >= 12
