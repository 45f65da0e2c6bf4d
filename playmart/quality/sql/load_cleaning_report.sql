-- uses: load_columns, raw_cells
SELECT IF(dataset = 'log', 'staging_events', 'staging_songs') AS table_name, column_name,
    count(line_no) FILTER (raw IS NULL) AS null_values, count(*) FILTER (raw = '') AS empty_values,
    count(*) FILTER (raw <> '' AND given IS NULL) AS blank_values,
    count(*) FILTER (given <> fitted) AS cut_values, count(*) FILTER (given = fitted) AS intact_values,
    max(strlen(raw))::INT AS max_bytes
FROM load_columns LEFT JOIN raw_cells USING (dataset, column_name, type)
WHERE dataset <> 'nested' AND type = 'text'
GROUP BY ALL
