-- uses: session_plays
WITH moves AS (
    SELECT song, artist, lead(song) OVER w AS next_song, lead(artist) OVER w AS next_artist
    FROM session_plays WINDOW w AS (PARTITION BY user_id, session_id ORDER BY ts, song, artist)
    QUALIFY next_song <> song OR next_artist <> artist
)
SELECT song, artist, row_number() OVER (w ORDER BY transitions DESC, next_song, next_artist)::INT AS place,
    next_song, next_artist, transitions, transitions / sum(transitions) OVER w AS probability
FROM (SELECT *, count(*) AS transitions FROM moves GROUP BY ALL)
WINDOW w AS (PARTITION BY song, artist)
QUALIFY place <= 3
