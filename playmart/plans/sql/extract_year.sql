-- uses: dim_time
SELECT start_time, year FROM dim_time
