-- uses: dim_time
SELECT start_time, weekday FROM dim_time
