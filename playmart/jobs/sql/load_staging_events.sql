-- uses: json_by_paths
SELECT * EXCLUDE (file_path, line_no) FROM json_by_paths
