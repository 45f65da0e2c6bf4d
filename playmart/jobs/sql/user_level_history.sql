WITH instants AS (
    SELECT user_id, ts, max(level) AS level FROM activity_log
    WHERE COLUMNS(['user_id', 'ts', 'level']) IS NOT NULL GROUP BY ALL
), starts AS (
    FROM instants QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, row_number() OVER w::INT AS version, level, ts AS valid_from,
    lead(ts) OVER w AS valid_to, lead(ts) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY ts)
