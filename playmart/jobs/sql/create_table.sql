-- uses: staged_tables
SELECT table_name, column_count, coalesce(staged_rows, 0) AS row_count FROM staged_tables
