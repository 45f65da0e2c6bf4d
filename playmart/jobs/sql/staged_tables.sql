-- The seven tables, with their rows when only staging is filled.
SELECT * FROM (VALUES
    (1, 'staging_events', 18, (SELECT count(*) FROM activity_log)),
    (2, 'staging_songs', 10, (SELECT count(*) FROM song_catalog)),
    (3, 'fact_songplays', 9, NULL), (4, 'dim_users', 5, NULL), (5, 'dim_songs', 5, NULL),
    (6, 'dim_artists', 5, NULL), (7, 'dim_time', 7, NULL)
) AS staged(step, table_name, column_count, staged_rows)
