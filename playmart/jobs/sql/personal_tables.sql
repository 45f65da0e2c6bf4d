-- uses: facts, dim_users, dim_time
SELECT 'staging_events' AS table_name, count(*) AS row_count, count(DISTINCT user_id) AS users FROM activity_log
UNION ALL SELECT 'fact_songplays', count(*), count(DISTINCT user_id) FROM facts
UNION ALL SELECT 'dim_users', count(*), count(DISTINCT user_id) FROM dim_users
UNION ALL SELECT 'dim_time', count(*), NULL FROM dim_time
