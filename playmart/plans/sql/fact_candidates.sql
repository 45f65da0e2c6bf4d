SELECT DISTINCT ts AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM (SELECT * FROM activity_log WHERE page = 'NextSong')
LEFT JOIN (SELECT title AS song, artist_name AS artist, song_id, artist_id FROM song_catalog)
    USING (song, artist)
