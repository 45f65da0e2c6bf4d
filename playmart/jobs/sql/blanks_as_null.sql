-- uses: raw_cells
PIVOT (SELECT file_path, line_no, column_name, given FROM raw_cells WHERE dataset = 'log')
ON column_name IN (
    'artist', 'auth', 'first_name', 'gender', 'last_name', 'level', 'location', 'method', 'page',
    'song', 'user_agent'
) USING first(given)
