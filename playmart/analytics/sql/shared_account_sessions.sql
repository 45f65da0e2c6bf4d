WITH visits AS (
    SELECT user_id, session_id, location, min(ts) AS opened, max(ts) AS closed FROM activity_log
    WHERE page = 'NextSong' AND COLUMNS(['user_id', 'session_id', 'location', 'ts']) IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, count(*) AS visits, count(DISTINCT location) AS locations,
    count(conflict) AS conflicting_visits, min(conflict) AS first_conflict
FROM (
    SELECT *, (
        SELECT min(greatest(a.opened, b.opened)) FROM visits b
        WHERE a.user_id = b.user_id AND a.location <> b.location AND a.opened <= b.closed AND b.opened <= a.closed
    ) AS conflict
    FROM visits a
)
GROUP BY user_id HAVING conflicting_visits > 0
