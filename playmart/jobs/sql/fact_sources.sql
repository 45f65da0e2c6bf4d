-- uses: json_by_paths, json_by_name
SELECT l.file_path AS log_file, line_no, s.file_path AS song_file, ts AS start_time, user_id,
    song_id, artist_id
FROM json_by_paths l JOIN json_by_name s ON song = title AND artist = artist_name
WHERE page = 'NextSong' AND COLUMNS(['ts', 'user_id', 'song_id', 'artist_id']) IS NOT NULL
