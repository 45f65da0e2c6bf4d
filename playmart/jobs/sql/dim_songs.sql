-- uses: song_candidates
SELECT * FROM song_candidates WHERE title IS NOT NULL AND artist_id IS NOT NULL
