-- uses: distinct_plays
WITH runs AS (
    SELECT ts, ts + to_seconds(ceil(length)) AS ends FROM distinct_plays WHERE length IS NOT NULL
), changes AS (
    SELECT ts AS moment, 1 AS change FROM runs
    UNION ALL SELECT ends, -1 FROM runs
    UNION ALL SELECT unnest(generate_series(date_trunc('hour', ts), ends, INTERVAL 1 HOUR)), 0 FROM runs
), swept AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS running, count(*) FILTER (change = 1) AS started
    FROM changes GROUP BY moment
)
SELECT date_trunc('hour', moment) AS hour_start, max(running)::BIGINT AS peak,
    first(moment ORDER BY running DESC, moment) AS peak_at, sum(started)::BIGINT AS started
FROM swept WHERE running > 0 GROUP BY ALL
