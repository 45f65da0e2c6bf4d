SELECT DISTINCT user_id, session_id, ts, song, artist
FROM activity_log
WHERE page = 'NextSong' AND COLUMNS(['user_id', 'session_id', 'ts', 'song', 'artist']) IS NOT NULL
