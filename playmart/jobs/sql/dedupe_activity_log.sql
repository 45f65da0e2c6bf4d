SELECT * REPLACE (min(item_in_session) AS item_in_session, min(log_day) AS log_day), count(*) AS copies
FROM activity_log GROUP BY ALL
