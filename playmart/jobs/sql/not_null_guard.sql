-- uses: fact_candidates
SELECT *, nullif(concat_ws(',',
    IF(start_time IS NULL, 'start_time', NULL), IF(user_id IS NULL, 'user_id', NULL),
    IF(song_id IS NULL, 'song_id', NULL), IF(artist_id IS NULL, 'artist_id', NULL)
), '') AS null_columns
FROM fact_candidates
