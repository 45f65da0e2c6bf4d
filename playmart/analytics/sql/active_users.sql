-- uses: listening_days
SELECT activity_date, count(*) FILTER (day = activity_date) AS daily_users,
    count(DISTINCT user_id) FILTER (day > activity_date - 7) AS weekly_users,
    count(DISTINCT user_id) AS monthly_users, count(*) FILTER (first_day = activity_date) AS new_users,
    daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM listening_days)
JOIN (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM listening_days)
    ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
