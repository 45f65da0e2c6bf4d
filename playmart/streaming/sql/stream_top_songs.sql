-- uses: facts
SELECT row_number() OVER (ORDER BY plays DESC, song_id)::INT AS place, song_id, title, plays
FROM (SELECT song_id, count(*) AS plays FROM facts GROUP BY ALL)
JOIN (SELECT song_id, min(title) AS title FROM song_catalog GROUP BY ALL) USING (song_id)
QUALIFY place <= 10
