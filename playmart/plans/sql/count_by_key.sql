-- uses: facts, dim_songs
SELECT title, count(*) AS plays FROM facts JOIN dim_songs USING (song_id) GROUP BY ALL
