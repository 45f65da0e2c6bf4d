WITH RECURSIVE components AS (
    SELECT vec_id, label, len(embedding) AS dimensions,
        unnest(range(len(embedding))) AS place, CAST(unnest(embedding) AS DOUBLE) AS value
    FROM embeddings
), lengths AS (
    SELECT vec_id, sqrt(sum(value * value)) AS norm
    FROM components
    GROUP BY vec_id
    HAVING bool_and(coalesce(isfinite(value), false)) AND sum(value * value) > 0
), units AS (
    SELECT vec_id, label, dimensions, place, value / norm AS value
    FROM components JOIN lengths USING (vec_id)
), links AS (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM units a JOIN units b
        ON a.label = b.label AND a.dimensions = b.dimensions AND a.place = b.place
    WHERE a.vec_id <> b.vec_id
    GROUP BY a.vec_id, b.vec_id
    HAVING sum(a.value * b.value) >= 0.93
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT links.vec_id, reached FROM links JOIN reachable ON reachable.vec_id = other_id
), counted AS (
    SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id
)
SELECT
    reachable.vec_id,
    coalesce(max(n_links), 0) AS n_links,
    min(reached) AS component_id,
    min(reached) = reachable.vec_id AS kept
FROM reachable LEFT JOIN counted ON counted.vec_id = reachable.vec_id
GROUP BY reachable.vec_id
