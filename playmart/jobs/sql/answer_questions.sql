-- uses: top_songs, peak_hours, top_artists, count_by_keys
SELECT 'top_songs' AS question, 1 AS place, title AS answer, plays FROM top_songs
UNION ALL
SELECT 'peak_hours', 1, hour::VARCHAR, plays FROM peak_hours
UNION ALL
SELECT 'top_artists', row_number() OVER (ORDER BY plays DESC, artist)::INT, artist, plays FROM top_artists
UNION ALL
SELECT 'top_listeners', row_number() OVER (ORDER BY plays DESC, first_name, last_name)::INT AS place,
    "user", plays
FROM count_by_keys QUALIFY place <= 5
