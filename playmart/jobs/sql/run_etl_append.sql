-- uses: activity_log = load_staging_events, song_catalog = load_staging_songs, row_count_report
SELECT table_name, row_count AS rows_first, 2 * row_count AS rows_second,
    CASE table_name
        WHEN 'staging_events' THEN (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_log))
        WHEN 'staging_songs' THEN (SELECT count(*) FROM (SELECT DISTINCT * FROM song_catalog))
        WHEN 'fact_songplays' THEN 2 * row_count
        ELSE row_count
    END AS distinct_rows
FROM row_count_report
