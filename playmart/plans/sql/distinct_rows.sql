SELECT DISTINCT * EXCLUDE (log_day) FROM activity_log
