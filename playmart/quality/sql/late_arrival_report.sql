SELECT log_day, count(*) AS records, count(*) FILTER (delay IS NULL) AS no_time,
    count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay = 0) AS on_time,
    count(*) FILTER (delay = 1) AS late_one_day, count(*) FILTER (delay BETWEEN 2 AND 7) AS late_week,
    count(*) FILTER (delay >= 8) AS late_more, max(delay) AS max_delay,
    list(delay ORDER BY delay)[(99 * count(delay) + 99) // 100] AS p99_delay,
    count(DISTINCT ts::DATE) AS dates_touched
FROM (SELECT log_day, ts, (log_day - ts::DATE)::INT AS delay FROM activity_log)
GROUP BY log_day
