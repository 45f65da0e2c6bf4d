-- uses: facts
WITH tastes AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS artists
    FROM (SELECT DISTINCT user_id, artist_id FROM facts) QUALIFY artists >= 10
)
SELECT a.user_id, b.user_id AS other_user_id, count(*) AS shared_artists,
    count(*) / (a.artists + b.artists - count(*)) AS similarity
FROM tastes a JOIN tastes b ON a.artist_id = b.artist_id AND a.user_id < b.user_id
GROUP BY 1, 2, a.artists, b.artists
HAVING 10 * count(*) >= 3 * (a.artists + b.artists - count(*))
