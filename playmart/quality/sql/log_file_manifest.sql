-- uses: raw_texts, json_by_paths
SELECT file_path, count(*) AS lines, count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (NOT is_blank AND loaded.line_no IS NULL) AS rejected_lines,
    count(loaded.line_no) AS loaded_lines, min(ts) AS first_ts, max(ts) AS last_ts
FROM raw_texts LEFT JOIN json_by_paths loaded USING (file_path, line_no)
WHERE dataset = 'log'
GROUP BY ALL
