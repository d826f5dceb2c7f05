WITH RECURSIVE sound AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS parts
    FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
        AND len([part FOR part IN embedding IF part != 0]) > 0
), pairs AS MATERIALIZED (
    SELECT a.vec_id AS a, b.vec_id AS b, list_cosine_similarity(a.parts, b.parts) AS cosine
    FROM sound a JOIN sound b ON a.label = b.label AND len(a.parts) = len(b.parts) AND a.vec_id != b.vec_id
), links AS (
    SELECT a, b FROM pairs WHERE cosine >= 0.93
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT vec_id, b FROM reached JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
    vec_id = component_id AS kept
FROM reached
GROUP BY vec_id
