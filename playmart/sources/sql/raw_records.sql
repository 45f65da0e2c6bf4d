-- uses: raw_cells
SELECT dataset, file_path, line_no,
    map(list(column_name), list(cleaned)) AS v,
    string_agg(column_name, ',' ORDER BY column_name) FILTER (given IS NOT NULL AND cleaned IS NULL)
        AS bad_columns
FROM raw_cells
GROUP BY ALL
