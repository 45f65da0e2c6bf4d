-- uses: facts
SELECT start_time::DATE AS play_date, song_id, count(*) AS plays,
    count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT user_id) AS listeners
FROM facts GROUP BY ALL
