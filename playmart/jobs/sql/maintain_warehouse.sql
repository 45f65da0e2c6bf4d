-- uses: loaded = table_sizes, activity_log = stage_append, streamed = table_sizes
-- uses: song_catalog = all_songs, completed = table_sizes
SELECT 1 AS step, 'load' AS stage, * FROM loaded
UNION ALL SELECT 2, 'stream_log', * FROM streamed
UNION ALL SELECT 3, 'add_songs', * FROM completed
UNION ALL SELECT 4, 'backfill', * FROM completed
