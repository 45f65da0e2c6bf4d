-- uses: facts
SELECT grouping(weekday, hour, level)::INT AS rolled_up, weekday, hour, level, count(*) AS plays,
    count(DISTINCT user_id) AS listeners
FROM (SELECT dayofweek(start_time)::INT AS weekday, hour(start_time)::INT AS hour, level, user_id FROM facts)
GROUP BY CUBE (weekday, hour, level)
HAVING plays > 0
