SELECT * FROM song_catalog WHERE COLUMNS(['title', 'artist_name', 'song_id', 'artist_id']) IS NOT NULL
