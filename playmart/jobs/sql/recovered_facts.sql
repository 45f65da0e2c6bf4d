-- uses: facts, identified_songs, load_staging_songs
SELECT ts AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM (FROM activity_log ANTI JOIN identified_songs ON song = title AND artist = artist_name)
JOIN load_staging_songs ON song = title AND artist = artist_name
WHERE page = 'NextSong' AND COLUMNS(['ts', 'user_id', 'song_id', 'artist_id']) IS NOT NULL
EXCEPT
SELECT * FROM facts
