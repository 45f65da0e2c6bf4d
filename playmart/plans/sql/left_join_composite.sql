SELECT song, artist, ts AS start_time, user_id, level, session_id, location, user_agent, song_id, artist_id
FROM (SELECT * FROM activity_log WHERE page = 'NextSong')
LEFT JOIN (SELECT DISTINCT title AS song, artist_name AS artist, song_id, artist_id FROM song_catalog)
    USING (song, artist)
