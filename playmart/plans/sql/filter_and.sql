SELECT * FROM activity_log WHERE page = 'NextSong' AND user_id IS NOT NULL
