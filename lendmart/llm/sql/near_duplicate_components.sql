-- Each document's number of five-word shingles, and the least id that links of Jaccard similarity 0.75 lead to.
WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingled AS (
    SELECT DISTINCT
        doc_id,
        unnest([array_to_string(words[start : start + 4], ' ') FOR start IN range(1, greatest(len(words) - 3, 2))])
            AS shingle
    FROM worded
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled),
linked AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one
    JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS label FROM documents
    UNION
    SELECT partner, label FROM reached JOIN linked USING (doc_id) WHERE label < partner
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(label) AS component_id
FROM reached
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
