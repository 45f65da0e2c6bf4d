-- uses: session_plays
SELECT e.user_id, e.session_id, e.ts AS error_ts, p.ts AS play_ts, song, artist
FROM (
    SELECT DISTINCT user_id, session_id, ts FROM activity_log
    WHERE page = 'Error' AND COLUMNS(['user_id', 'session_id', 'ts']) IS NOT NULL
) e
LEFT JOIN session_plays p
    ON p.user_id = e.user_id AND p.session_id = e.session_id AND p.ts BETWEEN e.ts - INTERVAL 10 MINUTE AND e.ts
