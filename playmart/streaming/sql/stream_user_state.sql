SELECT user_id, min(ts) AS first_seen, max(ts) AS last_seen,
    last(level ORDER BY ts, level) FILTER (level IS NOT NULL) AS level,
    last(location ORDER BY ts, location) FILTER (location IS NOT NULL) AS location,
    max(ts) FILTER (page = 'NextSong') AS last_play
FROM activity_log
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id
