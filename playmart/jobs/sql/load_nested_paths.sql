-- uses: raw_records
SELECT file_path, line_no, v['page'] AS page, v['context_page'] AS context_page,
    v['volume']::INT AS volume, v['first_tag'] AS first_tag
FROM raw_records
WHERE dataset = 'nested' AND bad_columns IS NULL
