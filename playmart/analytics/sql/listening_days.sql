SELECT DISTINCT user_id, ts::DATE AS day FROM activity_log
WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
