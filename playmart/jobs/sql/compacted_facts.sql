WITH delivered AS (
    SELECT ts AS start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
        min(log_day) AS log_day
    FROM activity_log JOIN song_catalog ON song = title AND artist = artist_name
    WHERE page = 'NextSong' AND COLUMNS(['ts', 'user_id', 'song_id', 'artist_id']) IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (log_day),
    count(DISTINCT log_day) OVER (PARTITION BY year(start_time), month(start_time)) AS loads_before,
    1::BIGINT AS loads_after
FROM delivered
