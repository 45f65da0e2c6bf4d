WITH actions AS (
    SELECT *, replace(user_agent, '"', '') AS agent, replace(agent[instr(agent, '(') + 1:], ')', ';') AS details
    FROM (SELECT DISTINCT user_id, session_id, ts, page, status, user_agent FROM activity_log)
)
SELECT IF(instr(agent, '/') > 1, split_part(agent, '/', 1), 'unknown') AS player,
    IF(instr(agent, '(') > 0 AND instr(details, ';') > 1, split_part(details, ';', 1), 'unknown') AS device,
    count(*) AS actions, count(DISTINCT user_id) AS users, count(*) FILTER (page = 'NextSong') AS plays,
    count(*) FILTER (status >= 400) AS errors, errors / count(*) AS error_rate
FROM actions GROUP BY 1, 2
