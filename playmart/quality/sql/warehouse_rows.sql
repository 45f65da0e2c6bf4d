-- uses: facts, dim_users, dim_songs, dim_artists, dim_time
SELECT 'staging_events' AS table_name, COLUMNS(lambda name: name <> 'log_day') FROM activity_log
UNION ALL BY NAME SELECT 'staging_songs' AS table_name, * FROM song_catalog
UNION ALL BY NAME SELECT 'fact_songplays' AS table_name, * FROM facts
UNION ALL BY NAME SELECT 'dim_users' AS table_name, * FROM dim_users
UNION ALL BY NAME SELECT 'dim_songs' AS table_name, * FROM dim_songs
UNION ALL BY NAME SELECT 'dim_artists' AS table_name, * FROM dim_artists
UNION ALL BY NAME SELECT 'dim_time' AS table_name, * FROM dim_time
