-- uses: distinct_plays, identified_songs
SELECT *, plays * (candidates - 1) AS extra_matches
FROM (
    SELECT title, artist_name, count(DISTINCT (song_id, artist_id)) AS candidates,
        string_agg(DISTINCT song_id, ',' ORDER BY song_id) AS song_ids,
        (SELECT count(*) FROM distinct_plays WHERE song = title AND artist = artist_name) AS plays
    FROM identified_songs GROUP BY title, artist_name
)
WHERE candidates > 1
