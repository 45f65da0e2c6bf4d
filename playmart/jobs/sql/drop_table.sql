-- uses: staged_tables
SELECT table_name, staged_rows IS NOT NULL AS existed, coalesce(staged_rows, 0) AS rows_dropped,
    false AS remains
FROM staged_tables
