-- uses: raw_texts, load_columns
SELECT dataset, json_key,
    IF(dataset = 'log', '$[''' || json_key || ''']' IN (SELECT json_path FROM log_paths),
        json_key IN (SELECT column_name FROM load_columns c WHERE c.dataset = 'song')) AS mapped,
    count(*) AS records, count(DISTINCT file_path) AS files, min(file_path) AS first_file
FROM (SELECT dataset, file_path, unnest(list_distinct(json_keys(object))) AS json_key FROM raw_texts)
WHERE dataset <> 'nested'
GROUP BY dataset, json_key
