WITH marked AS (
    SELECT *, log_day = DATE '2024-12-06' AS withdrawn FROM activity_log
), plays AS (
    SELECT * FROM marked WHERE page = 'NextSong'
), stored AS (
    SELECT 'staging_events' AS table_name, NULL::BOOLEAN AS given, NOT withdrawn AS stays FROM marked
    UNION ALL
    SELECT 'fact_songplays', bool_or(withdrawn), bool_or(NOT withdrawn)
    FROM plays JOIN song_catalog ON song = title AND artist = artist_name
    WHERE COLUMNS(['ts', 'user_id', 'song_id', 'artist_id']) IS NOT NULL
    GROUP BY ts, user_id, level, song_id, artist_id, session_id, location, user_agent
    UNION ALL
    SELECT 'dim_users', bool_or(withdrawn), bool_or(NOT withdrawn)
    FROM plays WHERE user_id IS NOT NULL AND first_name IS NOT NULL
    GROUP BY user_id, first_name, last_name, gender, level
    UNION ALL
    SELECT 'dim_time', bool_or(withdrawn), bool_or(NOT withdrawn)
    FROM plays WHERE ts IS NOT NULL GROUP BY ts
)
SELECT table_name, count(stays) AS rows_before, count(*) FILTER (stays) AS rows_after,
    CASE WHEN table_name <> 'staging_events' THEN count(*) FILTER (stays AND given) END AS rows_shared
FROM (VALUES ('staging_events'), ('fact_songplays'), ('dim_users'), ('dim_time')) t(table_name)
    LEFT JOIN stored USING (table_name)
GROUP BY table_name
