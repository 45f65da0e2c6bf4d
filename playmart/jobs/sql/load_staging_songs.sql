-- uses: json_by_name
SELECT * EXCLUDE (file_path) FROM json_by_name
