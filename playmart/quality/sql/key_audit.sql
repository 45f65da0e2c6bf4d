-- uses: dim_users, dim_songs, dim_artists
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'dim_users' AS table_name, user_id::VARCHAR AS key_value FROM dim_users
    UNION ALL SELECT 'dim_songs', song_id FROM dim_songs
    UNION ALL SELECT 'dim_artists', artist_id FROM dim_artists
)
GROUP BY ALL HAVING row_count > 1
