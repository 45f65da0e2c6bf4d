-- Every delivered text, with the text again as `object` if it is one JSON object.
SELECT *, regexp_full_match(json_text, '[ \t\n\v\f\r]*') AS is_blank,
    CASE WHEN try(json_type(json_text)) = 'OBJECT' THEN json_text END AS object
FROM (
    SELECT unnest(['log', 'nested']) AS dataset, file_path, line_no, json_text FROM log_lines
    UNION ALL
    SELECT 'song', file_path, 1, json_text FROM song_files
)
