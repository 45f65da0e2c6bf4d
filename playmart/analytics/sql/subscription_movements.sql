WITH weekly AS (
    SELECT user_id, date_trunc('week', ts)::DATE AS week_start,
           last(level ORDER BY ts, level) = 'paid' AS pays
    FROM activity_log
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, lag(pays) OVER (PARTITION BY user_id ORDER BY week_start) AS paid_before FROM weekly
), movements AS (
    SELECT week_start, count(*) AS users,
           count(*) FILTER (pays AND paid_before IS NULL) AS joined,
           count(*) FILTER (pays AND NOT paid_before) AS upgraded,
           count(*) FILTER (paid_before AND NOT pays) AS downgraded
    FROM compared GROUP BY week_start
)
SELECT *, sum(joined + upgraded - downgraded) OVER (ORDER BY week_start)::BIGINT AS subscribers
FROM movements
