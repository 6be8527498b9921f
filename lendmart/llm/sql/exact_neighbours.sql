-- For every twentieth embedding, the 20 largest inner products with the others, with components in whole 64ths.
WITH quantized AS (
    SELECT vec_id, [floor(64 * component::DOUBLE) FOR component IN embedding] AS vector
    FROM embeddings
    WHERE len([component FOR component IN embedding IF isfinite(component)]) = len(embedding)
),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM quantized AS asking
    JOIN quantized AS other ON other.vec_id != asking.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
