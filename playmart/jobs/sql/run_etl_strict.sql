-- uses: staged_tables, row_count_report, not_null_violations
WITH checked AS (
    SELECT step - 2 AS number, table_name, row_count, refused,
        min(step - 2) FILTER (refused > 0) OVER () AS fails_at
    FROM staged_tables JOIN row_count_report USING (table_name)
    LEFT JOIN (SELECT table_name, sum(row_count)::BIGINT AS refused FROM not_null_violations GROUP BY ALL)
        USING (table_name)
    WHERE step > 2
)
SELECT number AS step, table_name,
    CASE WHEN number = fails_at THEN 'failed' WHEN number > fails_at THEN 'skipped' ELSE 'loaded' END AS status,
    IF(status = 'loaded', checked.row_count, 0) AS row_count,
    IF(status = 'skipped', NULL, coalesce(refused, 0)) AS violations
FROM checked
