-- uses: log_records
SELECT * EXCLUDE (bad_columns) FROM log_records WHERE bad_columns IS NULL
