WITH RECURSIVE stages(step, stage, wanted_page, wanted_level) AS (
    VALUES (1, 'free_play', 'NextSong', 'free'), (2, 'offer', 'Upgrade', NULL),
        (3, 'submit', 'Submit Upg', NULL), (4, 'paid_play', 'NextSong', 'paid')
), records AS (
    SELECT step, user_id, ts FROM activity_log JOIN stages ON page = wanted_page
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND (wanted_level IS NULL OR level = wanted_level)
), reached AS (
    SELECT step, user_id, NULL::TIMESTAMP AS since, min(ts) AS ts FROM records WHERE step = 1 GROUP BY 1, 2
    UNION ALL
    SELECT r.step, r.user_id, reached.ts, min(r.ts)
    FROM reached JOIN records r ON r.user_id = reached.user_id AND r.step = reached.step + 1 AND r.ts > reached.ts
    GROUP BY 1, 2, 3
)
SELECT step, stage, count(user_id) AS users,
    count(user_id) / nullif(lag(count(user_id)) OVER (ORDER BY step), 0) AS conversion,
    median((epoch_us(ts) - epoch_us(since)) / 1e6) AS median_seconds
FROM stages LEFT JOIN reached USING (step)
GROUP BY step, stage
