-- uses: facts, dim_users, dim_songs, dim_artists, dim_time
SELECT dimension, key_value, count(*) AS facts, min(start_time) AS first_play, max(start_time) AS last_play
FROM (
    SELECT 'dim_users' AS dimension, user_id::VARCHAR AS key_value, start_time
    FROM facts ANTI JOIN dim_users USING (user_id)
    UNION ALL SELECT 'dim_songs', song_id, start_time FROM facts ANTI JOIN dim_songs USING (song_id)
    UNION ALL SELECT 'dim_artists', artist_id, start_time FROM facts ANTI JOIN dim_artists USING (artist_id)
    UNION ALL SELECT 'dim_time', start_time::VARCHAR, start_time FROM facts ANTI JOIN dim_time USING (start_time)
)
GROUP BY ALL
