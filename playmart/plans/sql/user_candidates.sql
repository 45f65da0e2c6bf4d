SELECT user_id, first_name, last_name, gender, level
FROM activity_log
WHERE page = 'NextSong' AND user_id IS NOT NULL
GROUP BY ALL
