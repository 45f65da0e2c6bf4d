-- uses: dim_time
SELECT start_time, month FROM dim_time
