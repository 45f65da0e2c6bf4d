-- uses: facts
WITH paid AS (
    SELECT date_trunc('month', start_time)::DATE AS month, user_id, artist_id
    FROM facts WHERE level = 'paid'
), weighed AS (
    SELECT *,
           count(*) OVER (PARTITION BY month, user_id) AS user_plays,
           count(*) OVER (PARTITION BY month) AS all_plays,
           count(DISTINCT user_id) OVER (PARTITION BY month) AS all_listeners
    FROM paid
)
SELECT month, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) / max(all_plays) AS pro_rata_share,
       sum(1 / user_plays) / max(all_listeners) AS user_centric_share
FROM weighed GROUP BY month, artist_id
