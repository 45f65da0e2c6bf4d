-- uses: load_columns
WITH cells AS (
    SELECT 'log' AS dataset, *
    FROM (SELECT COLUMNS(* EXCLUDE (log_day))::VARCHAR FROM activity_log)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM song_catalog)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT dataset, column_name, type, IF(type = 'double' AND value = '-0.0', '0.0', value) AS shown,
        count(cells.dataset) AS n
    FROM load_columns LEFT JOIN cells USING (dataset, column_name)
    WHERE dataset <> 'nested' GROUP BY ALL
)
SELECT IF(dataset = 'log', 'staging_events', 'staging_songs') AS table_name, column_name,
    sum(n)::BIGINT AS row_count, sum(IF(shown IS NULL, n, 0))::BIGINT AS null_count,
    count(shown) AS distinct_count, max(IF(shown IS NULL, 0, n)) AS top_value_rows,
    (max(strlen(shown)) FILTER (type = 'text'))::INT AS max_bytes
FROM counted GROUP BY ALL
