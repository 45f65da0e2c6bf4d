-- uses: dim_songs
SELECT * FROM dim_songs ORDER BY title
