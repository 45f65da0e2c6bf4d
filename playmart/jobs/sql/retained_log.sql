SELECT * FROM activity_log
QUALIFY user_id IS NULL OR max(log_day) OVER () - max(log_day) OVER (PARTITION BY user_id) <= 30
