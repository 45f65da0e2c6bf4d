-- uses: session_plays
WITH credited AS (
    SELECT user_id, session_id, ts, song, artist
    FROM (SELECT DISTINCT user_id, session_id, ts AS liked_at FROM activity_log WHERE page = 'Like')
    JOIN session_plays USING (user_id, session_id)
    WHERE ts BETWEEN liked_at - INTERVAL 10 MINUTE AND liked_at
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id, liked_at ORDER BY ts DESC, song DESC, artist DESC) = 1
)
SELECT song, artist, count(*) AS likes, count(DISTINCT user_id) AS fans, plays,
    count(DISTINCT (user_id, session_id, ts)) AS liked_plays
FROM credited JOIN (SELECT song, artist, count(*) AS plays FROM session_plays GROUP BY ALL) USING (song, artist)
GROUP BY ALL
