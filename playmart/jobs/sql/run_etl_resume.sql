-- uses: staged_tables, run_etl
SELECT step, table_name, IF(step <= 3, 1, 2) AS finished_in_run, row_count, rejected_count
FROM staged_tables JOIN run_etl USING (table_name)
