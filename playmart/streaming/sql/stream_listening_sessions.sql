-- uses: distinct_plays
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM distinct_plays
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS plays, count(DISTINCT artist) AS artists
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM marked)
GROUP BY user_id, number
