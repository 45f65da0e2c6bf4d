-- uses: facts, dim_songs
SELECT song_id, start_time, user_id, title, year, duration FROM facts JOIN dim_songs USING (song_id)
