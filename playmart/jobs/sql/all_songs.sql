-- uses: load_staging_songs
SELECT * FROM song_catalog UNION ALL SELECT * FROM load_staging_songs
