-- uses: facts
SELECT location, row_number() OVER (PARTITION BY location ORDER BY plays DESC, artist_id)::INT AS place,
    artist_id, artist_name, plays, listeners, plays / sum(plays) OVER (PARTITION BY location) AS share
FROM (SELECT location, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners FROM facts GROUP BY ALL)
JOIN (SELECT artist_id, min(artist_name) AS artist_name FROM song_catalog GROUP BY ALL) USING (artist_id)
QUALIFY place <= 3
