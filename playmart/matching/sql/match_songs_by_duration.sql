-- uses: distinct_plays, identified_songs
SELECT user_id, ts, song, artist, song_id, artist_id,
    IF(duration > 0 AND duration <= 86400, abs(length - duration), NULL) AS gap_seconds,
    count(DISTINCT (song_id, artist_id)) OVER play AS candidates
FROM distinct_plays JOIN identified_songs ON song = title AND artist = artist_name
WINDOW play AS (PARTITION BY user_id, ts, song, artist)
QUALIFY row_number() OVER (play ORDER BY gap_seconds, song_id, artist_id) = 1
