-- uses: plays_by_artist
SELECT artist FROM plays_by_artist ORDER BY plays DESC, artist
