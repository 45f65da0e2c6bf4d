-- uses: distinct_plays
SELECT user_id, count(*) AS plays, count(DISTINCT (song, artist)) AS songs, count(DISTINCT artist) AS artists,
    count(DISTINCT ts::DATE) AS active_days, min(ts) AS first_play, max(ts) AS last_play,
    first(artist ORDER BY of_artist DESC, artist) AS top_artist, max(of_artist) / count(*) AS top_artist_share,
    first(hour(ts) ORDER BY of_hour DESC, hour(ts))::INT AS top_hour
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id, artist) AS of_artist,
        count(*) OVER (PARTITION BY user_id, hour(ts)) AS of_hour
    FROM distinct_plays
)
GROUP BY user_id
