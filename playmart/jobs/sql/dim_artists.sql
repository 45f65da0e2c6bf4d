-- uses: artist_candidates
SELECT * FROM artist_candidates WHERE name IS NOT NULL
