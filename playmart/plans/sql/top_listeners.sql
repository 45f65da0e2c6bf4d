-- uses: count_by_keys
SELECT "user", plays FROM count_by_keys ORDER BY plays DESC, first_name, last_name NULLS LAST LIMIT 5
