-- uses: facts, dim_artists
SELECT name AS artist, count(*) AS plays FROM facts JOIN dim_artists USING (artist_id) GROUP BY ALL
