-- uses: plays_by_artist
SELECT * FROM plays_by_artist ORDER BY plays DESC, artist LIMIT 3
