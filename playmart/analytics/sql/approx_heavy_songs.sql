SELECT song, artist, count(*) AS records, sum(count(*)) OVER ()::BIGINT AS total_records
FROM activity_log
WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
GROUP BY song, artist
QUALIFY 1000 * records >= total_records
