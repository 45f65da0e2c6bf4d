SELECT date_trunc('hour', ts) AS hour_start, level, count(DISTINCT (user_id, ts, song, artist)) AS plays,
    count(DISTINCT user_id) AS listeners
FROM activity_log
WHERE page = 'NextSong' AND COLUMNS(['user_id', 'ts', 'song', 'artist']) IS NOT NULL
GROUP BY ALL
