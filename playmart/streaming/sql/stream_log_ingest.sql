-- uses: json_by_paths
SELECT * FROM json_by_paths
