-- uses: facts
WITH daily AS (
    SELECT start_time::DATE AS play_date, song_id, count(DISTINCT user_id) AS listeners FROM facts GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(p.listeners), 0)::BIGINT AS prior_listeners
    FROM daily d LEFT JOIN daily p ON p.song_id = d.song_id AND d.play_date - p.play_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT play_date, row_number() OVER (PARTITION BY play_date ORDER BY lift DESC, listeners DESC, song_id)::INT AS place,
    song_id, listeners, prior_listeners, lift
FROM (SELECT *, 7 * (listeners + 1) / (prior_listeners + 7) AS lift FROM compared)
QUALIFY place <= 5
