WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, artist_name FROM song_catalog WHERE artist_id IS NOT NULL
), reached(artist_id, other) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT reached.artist_id, b.artist_id
    FROM reached JOIN credits a ON a.artist_id = other JOIN credits b ON a.artist_name = b.artist_name
), grouped AS (
    SELECT artist_id, min(other) AS group_id FROM reached GROUP BY ALL
)
FROM grouped JOIN (
    SELECT group_id, count(DISTINCT artist_id) AS group_size, count(DISTINCT artist_name) AS group_names
    FROM grouped JOIN credits USING (artist_id) GROUP BY ALL
) USING (group_id)
