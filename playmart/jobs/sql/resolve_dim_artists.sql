WITH votes AS (SELECT DISTINCT * FROM song_catalog WHERE artist_id IS NOT NULL),
named AS (
    SELECT artist_id, artist_name AS name FROM votes WHERE name IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, name) = 1
), located AS (
    SELECT artist_id, artist_location AS location FROM votes WHERE location IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, location) = 1
), placed AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude FROM votes
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, latitude, longitude) = 1
), counted AS (
    SELECT artist_id, count(DISTINCT artist_name) AS names, count(DISTINCT song_id) AS songs
    FROM votes GROUP BY ALL
)
FROM named LEFT JOIN located USING (artist_id) LEFT JOIN placed USING (artist_id) JOIN counted USING (artist_id)
