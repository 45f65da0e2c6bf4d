SELECT user_id, session_id, min(ts) AS started_at, max(ts) AS ended_at,
    (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds, count(*) AS actions,
    count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (page = 'Error') AS errors,
    first(page ORDER BY ts, page) AS entry_page, last(page ORDER BY ts, page) AS exit_page
FROM (SELECT DISTINCT user_id, session_id, ts, page, song, artist FROM activity_log)
WHERE COLUMNS(['user_id', 'session_id', 'ts', 'page']) IS NOT NULL
GROUP BY user_id, session_id
