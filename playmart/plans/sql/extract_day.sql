-- uses: dim_time
SELECT start_time, day FROM dim_time
