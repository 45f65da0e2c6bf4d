-- uses: load_staging_events
WITH usable AS (
    SELECT user_id, first_name, last_name, gender, level, ts, log_day IS NOT NULL AS was_stored,
        row_number() OVER (
            PARTITION BY user_id ORDER BY ts DESC, level DESC, first_name DESC, last_name DESC, gender DESC
        ) AS age
    FROM (FROM activity_log UNION ALL BY NAME FROM load_staging_events)
    WHERE page = 'NextSong' AND COLUMNS(['user_id', 'first_name', 'ts']) IS NOT NULL
), old AS (
    SELECT * FROM usable WHERE was_stored QUALIFY age = min(age) OVER (PARTITION BY user_id)
)
SELECT user_id, new.first_name, new.last_name, new.gender, new.level, new.ts AS last_play,
    CASE WHEN old.ts IS NULL THEN 'inserted'
        WHEN [new.first_name, new.last_name, new.gender, new.level]
            IS DISTINCT FROM [old.first_name, old.last_name, old.gender, old.level] THEN 'updated'
        ELSE 'unchanged' END AS change
FROM usable new LEFT JOIN old USING (user_id)
WHERE new.age = 1
