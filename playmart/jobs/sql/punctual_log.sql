SELECT * FROM activity_log WHERE log_day <= ts::DATE
