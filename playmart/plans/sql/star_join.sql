-- uses: facts, dim_time, dim_users
SELECT user_id, start_time, song_id, hour, weekday, first_name, last_name
FROM facts JOIN dim_time USING (start_time) JOIN dim_users USING (user_id)
WHERE hour = 0
