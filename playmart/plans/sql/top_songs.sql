-- uses: count_by_key
SELECT * FROM count_by_key ORDER BY plays DESC, title LIMIT 1
