-- uses: facts, dim_time
SELECT hour, count(*) AS plays FROM facts JOIN dim_time USING (start_time)
GROUP BY ALL ORDER BY plays DESC, hour LIMIT 1
