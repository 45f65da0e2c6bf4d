SELECT file_path, json_text FROM log_lines
