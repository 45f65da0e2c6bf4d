-- uses: dim_songs
SELECT * FROM dim_songs
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY year DESC, duration DESC, title, artist_id) = 1
