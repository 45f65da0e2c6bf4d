-- uses: facts, dim_users, dim_songs, dim_artists, dim_time
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM activity_log
UNION ALL SELECT 'staging_songs', count(*) FROM song_catalog
UNION ALL SELECT 'fact_songplays', count(*) FROM facts
UNION ALL SELECT 'dim_users', count(*) FROM dim_users
UNION ALL SELECT 'dim_songs', count(*) FROM dim_songs
UNION ALL SELECT 'dim_artists', count(*) FROM dim_artists
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
