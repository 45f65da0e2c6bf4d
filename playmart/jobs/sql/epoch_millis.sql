-- uses: log_records
SELECT file_path, line_no, ts FROM log_records
