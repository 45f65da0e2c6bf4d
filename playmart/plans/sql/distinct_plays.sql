SELECT user_id, ts, song, artist, max(length) FILTER (length > 0 AND length <= 86400) AS length
FROM activity_log
WHERE page = 'NextSong' AND COLUMNS(['user_id', 'ts', 'song', 'artist']) IS NOT NULL
GROUP BY ALL
