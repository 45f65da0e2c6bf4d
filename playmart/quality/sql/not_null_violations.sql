-- uses: not_null_guard, user_candidates, song_candidates, artist_candidates
SELECT table_name, null_columns, count(*) AS row_count
FROM (
    SELECT 'fact_songplays' AS table_name, null_columns FROM not_null_guard
    UNION ALL SELECT 'dim_users', 'first_name' FROM user_candidates WHERE first_name IS NULL
    UNION ALL SELECT 'dim_songs',
        concat_ws(',', IF(title IS NULL, 'title', NULL), IF(artist_id IS NULL, 'artist_id', NULL))
    FROM song_candidates
    UNION ALL SELECT 'dim_artists', 'name' FROM artist_candidates WHERE name IS NULL
)
WHERE null_columns <> ''
GROUP BY ALL
