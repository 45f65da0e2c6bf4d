-- uses: facts
SELECT decade, count(DISTINCT song_id) AS songs, count(DISTINCT facts.song_id) AS played_songs,
    count(user_id) AS plays, count(DISTINCT user_id) AS listeners, played_songs / songs AS played_share
FROM (
    SELECT song_id, max(year) FILTER (year > 0) // 10 * 10 AS decade FROM song_catalog
    WHERE song_id IS NOT NULL GROUP BY song_id
)
LEFT JOIN facts USING (song_id)
GROUP BY decade
