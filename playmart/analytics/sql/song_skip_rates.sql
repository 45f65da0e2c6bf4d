-- uses: session_plays
SELECT song, artist, count(*) AS plays, count(next_ts) AS followed,
    count(*) FILTER (next_ts < ts + INTERVAL 30 SECOND) AS skips, skips / nullif(followed, 0) AS skip_rate
FROM (
    SELECT *, lead(ts) OVER (PARTITION BY user_id, session_id ORDER BY ts, song, artist) AS next_ts
    FROM session_plays
)
GROUP BY song, artist
