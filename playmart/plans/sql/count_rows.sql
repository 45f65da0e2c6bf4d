-- uses: facts
SELECT count(*) AS row_count FROM facts
