-- uses: listening_days
WITH runs AS (
    SELECT user_id, min(day) AS opened, max(day) AS closed, count(*) AS days
    FROM (SELECT *, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS run FROM listening_days)
    GROUP BY user_id, run
)
SELECT user_id, count(*) AS streaks, max(days)::INT AS longest_days,
    first(opened ORDER BY days DESC, opened) AS longest_start, coalesce(max(pause), 0)::INT AS longest_break
FROM (SELECT *, opened - lag(closed) OVER (PARTITION BY user_id ORDER BY opened) - 1 AS pause FROM runs)
GROUP BY user_id
