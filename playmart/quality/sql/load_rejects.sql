-- uses: raw_texts, raw_records
SELECT dataset, file_path, line_no, IF(object IS NULL, 'malformed', 'bad_value') AS reason,
    bad_columns, json_text
FROM raw_texts LEFT JOIN raw_records USING (dataset, file_path, line_no)
WHERE dataset <> 'nested' AND NOT is_blank AND (object IS NULL OR bad_columns IS NOT NULL)
