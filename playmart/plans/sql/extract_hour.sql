-- uses: dim_time
SELECT start_time, hour FROM dim_time
