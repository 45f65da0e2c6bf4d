-- uses: facts
SELECT *,
    (SELECT min(title) FROM song_catalog s WHERE s.song_id = f.song_id) AS title,
    (SELECT min(artist_name) FROM song_catalog s WHERE s.artist_id = f.artist_id) AS artist_name,
    (SELECT max(s.year) FROM song_catalog s WHERE s.song_id = f.song_id AND s.year > 0) AS release_year,
    year(start_time)::INT AS year, month(start_time)::INT AS month, hour(start_time)::INT AS hour,
    dayofweek(start_time)::INT AS weekday
FROM facts f
