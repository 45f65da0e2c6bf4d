-- uses: dim_time
SELECT start_time, week FROM dim_time
