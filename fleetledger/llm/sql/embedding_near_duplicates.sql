-- Every pair of usable vectors compared in double precision, and the smallest id that each one's links lead to.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON one.vec_id <> other.vec_id AND len(one.vector) = len(other.vector)
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95
), reached(vec_id, partner) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.partner FROM reached JOIN links ON links.vec_id = reached.partner
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(partner) AS component_id,
    min(partner) = vec_id AS kept
FROM reached
GROUP BY vec_id
