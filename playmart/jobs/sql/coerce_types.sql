-- uses: log_records
SELECT file_path, line_no, item_in_session, length, registration, session_id, status, ts, user_id, bad_columns
FROM log_records
