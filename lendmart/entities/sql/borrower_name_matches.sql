-- Every two names in a country whose clean forms are at most one edit apart.
-- They are if they have the same start and end around at most one character each.
WITH names AS (
    SELECT DISTINCT country_code, borrower, regexp_replace(trim(lower(borrower), ' '), ' +', ' ', 'g') AS clean
    FROM loan_rows
)
SELECT country_code, a.borrower AS borrower_a, b.borrower AS borrower_b, (a.clean != b.clean)::INT AS edit_distance
FROM names AS a
JOIN names AS b USING (country_code)
WHERE a.borrower < b.borrower
    AND abs(length(a.clean) - length(b.clean)) <= 1
    AND (a.clean = b.clean OR list_bool_or([
        left(a.clean, place) = left(b.clean, place)
            AND right(a.clean, greatest(length(a.clean), length(b.clean)) - place - 1)
                = right(b.clean, greatest(length(a.clean), length(b.clean)) - place - 1)
        FOR place IN range(greatest(length(a.clean), length(b.clean)))
    ]))
