-- uses: facts, identified_songs
WITH fates AS (
    SELECT ts::DATE AS event_date, CASE
        WHEN page IS DISTINCT FROM 'NextSong' THEN 'other'
        WHEN ts IS NULL OR user_id IS NULL THEN 'incomplete'
        WHEN EXISTS (FROM identified_songs WHERE title = song AND artist_name = artist) THEN 'matched'
        ELSE 'unmatched' END AS fate
    FROM activity_log
)
SELECT event_date, count(*) AS records, count(*) FILTER (fate = 'other') AS other_pages,
    count(*) FILTER (fate = 'incomplete') AS incomplete, count(*) FILTER (fate = 'unmatched') AS unmatched,
    count(*) FILTER (fate = 'matched') AS matched,
    (SELECT count(*) FROM facts WHERE start_time::DATE = event_date) AS facts,
    matched / nullif(matched + unmatched, 0) AS match_rate
FROM fates GROUP BY event_date
