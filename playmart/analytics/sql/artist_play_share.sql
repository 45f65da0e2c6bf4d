-- uses: facts
SELECT artist_id, row_number() OVER w AS place, plays, paid_plays, plays / sum(plays) OVER () AS share,
    sum(plays) OVER w / sum(plays) OVER () AS cumulative_share
FROM (SELECT artist_id, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays FROM facts GROUP BY ALL)
WINDOW w AS (ORDER BY plays DESC, artist_id)
