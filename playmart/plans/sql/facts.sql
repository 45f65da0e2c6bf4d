-- uses: fact_candidates
SELECT * FROM fact_candidates
WHERE COLUMNS(['start_time', 'user_id', 'song_id', 'artist_id']) IS NOT NULL
