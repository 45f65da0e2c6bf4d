-- uses: facts, dim_users, dim_songs, dim_artists, dim_time
WITH matches AS (
    SELECT unnest(['dim_users', 'dim_songs', 'dim_artists', 'dim_time']) AS dimension,
        unnest([
            (SELECT count(*) FROM dim_users WHERE user_id = facts.user_id),
            (SELECT count(*) FROM dim_songs WHERE song_id = facts.song_id),
            (SELECT count(*) FROM dim_artists WHERE artist_id = facts.artist_id),
            (SELECT count(*) FROM dim_time WHERE start_time = facts.start_time)
        ]) AS held
    FROM facts
)
SELECT dimension, count(held) AS facts,
    count(*) FILTER (held = 0) AS lost_facts,
    count(*) FILTER (held > 1) AS multiplied_facts,
    coalesce(sum(held), 0)::BIGINT AS joined_rows
FROM (VALUES ('dim_users'), ('dim_songs'), ('dim_artists'), ('dim_time')) AS listed(dimension)
LEFT JOIN matches USING (dimension)
GROUP BY dimension
