WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0),
comparable AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other, a.vector AS one, b.vector AS another
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id),
links AS MATERIALIZED (SELECT vec_id, other FROM comparable WHERE list_cosine_similarity(one, another) >= 0.93),
reached(vec_id, root) AS (
    SELECT vec_id, vec_id FROM embeddings WHERE vec_id NOT IN (SELECT vec_id FROM links WHERE other < vec_id)
    UNION
    SELECT other, root FROM reached JOIN links USING (vec_id))
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(root) AS component_id, vec_id = min(root) AS kept
FROM reached
GROUP BY vec_id
