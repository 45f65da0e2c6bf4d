-- uses: count_by_key
SELECT *, row_number() OVER (ORDER BY plays DESC, title)::INT AS place FROM count_by_key
QUALIFY place <= 5
