-- uses: distinct_plays, identified_songs
SELECT song, artist, CASE
        WHEN EXISTS (FROM song_catalog WHERE title = song AND artist_name = artist) THEN 'missing_id'
        WHEN EXISTS (FROM song_catalog WHERE artist_name = artist) THEN 'unknown_title'
        ELSE 'unknown_artist' END AS cause,
    count(*) AS plays, count(DISTINCT user_id) AS listeners, min(ts) AS first_play, max(ts) AS last_play
FROM distinct_plays ANTI JOIN identified_songs ON song = title AND artist = artist_name
GROUP BY song, artist
