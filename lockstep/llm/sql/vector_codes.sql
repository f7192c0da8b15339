WITH RECURSIVE kept AS MATERIALIZED (
    SELECT vec_id, label, embedding
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
components AS MATERIALIZED (
    SELECT vec_id, place // (n // 8) AS part, place, floor(4096 * x::DOUBLE)::BIGINT AS value
    FROM (SELECT vec_id, len(embedding) AS n, unnest(embedding) AS x, unnest(range(n)) AS place FROM kept)),
codebooks(step, place, entry, centre) AS (
    SELECT 0, place, row_number() OVER (PARTITION BY place ORDER BY vec_id) - 1 AS entry, value
    FROM components
    QUALIFY entry < 16
    UNION ALL (
        WITH distances AS (
            SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
            FROM components JOIN codebooks USING (place) GROUP BY ALL),
        nearest AS (SELECT vec_id, part, first(entry ORDER BY distance, entry) AS entry FROM distances GROUP BY ALL),
        means AS (
            SELECT place, entry, floor(sum(value) / count(*))::BIGINT AS mean
            FROM components JOIN nearest USING (vec_id, part) GROUP BY ALL)
        SELECT step + 1, place, entry, coalesce(mean, centre)
        FROM codebooks LEFT JOIN means USING (place, entry)
        WHERE step < 6)),
fitted AS MATERIALIZED (
    SELECT part, place, entry, centre
    FROM codebooks JOIN (SELECT DISTINCT part, place FROM components) USING (place)
    WHERE step = 6),
chosen AS (
    SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
    FROM components JOIN fitted USING (part, place)
    GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1)
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM fitted) AS codebooks_sha256
FROM chosen JOIN kept USING (vec_id)
GROUP BY vec_id, label
