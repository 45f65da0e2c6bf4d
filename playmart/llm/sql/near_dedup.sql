WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT
            doc_id,
            unnest(list_transform(
                range(1, greatest(len(words) - 4, 1) + 1),
                lambda first_word: array_to_string(words[first_word:first_word + 4], ' ')
            )) AS shingle
        FROM worded
        WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS in_both
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * in_both >= 75 * (a.n_shingles + b.n_shingles - in_both)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT links.doc_id, reached FROM links JOIN reachable ON reachable.doc_id = other_id
)
SELECT
    reachable.doc_id,
    coalesce(max(n_shingles), 0) AS n_shingles,
    min(reached) AS component_id,
    min(reached) = reachable.doc_id AS kept
FROM reachable LEFT JOIN sizes ON sizes.doc_id = reachable.doc_id
GROUP BY reachable.doc_id
