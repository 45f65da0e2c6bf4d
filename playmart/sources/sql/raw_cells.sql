-- uses: raw_texts, load_columns
-- One row per object and column, with the value before and after cleaning.
SELECT dataset, file_path, line_no, column_name, type, width, raw,
    CASE WHEN NOT regexp_full_match(raw, '[ \t\n\v\f\r]*') THEN raw END AS given,
    CASE WHEN strlen(raw) > width
        THEN left(raw, len(list_filter(range(1, width + 1), lambda n: strlen(left(raw, n)) <= width)))
        ELSE raw END AS fitted,
    CASE WHEN regexp_full_match(raw, '\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*') THEN raw END AS number,
    TRY_CAST(number AS DECIMAL(38, 18)) AS exact,
    CASE WHEN exact = trunc(exact) THEN TRY_CAST(exact AS BIGINT) END AS whole,
    CASE
        WHEN given IS NULL THEN NULL
        WHEN type = 'text' THEN fitted
        WHEN type = 'double' AND isfinite(TRY_CAST(number AS DOUBLE)) THEN number
        WHEN type = 'int' THEN TRY_CAST(whole AS INT)::VARCHAR
        WHEN type = 'bigint' THEN whole::VARCHAR
        WHEN type = 'time' AND whole BETWEEN -62135596800000 AND 253402300799999 THEN whole::VARCHAR
    END AS cleaned
FROM (
    SELECT *, json_extract_string(object, path) AS raw
    FROM raw_texts JOIN load_columns USING (dataset)
    WHERE object IS NOT NULL
)
