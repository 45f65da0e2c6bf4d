-- uses: staged_tables
SELECT table_name, column_count, staged_rows AS rows_before, 0::BIGINT AS rows_after FROM staged_tables
