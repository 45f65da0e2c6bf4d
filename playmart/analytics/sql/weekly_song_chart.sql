-- uses: facts
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id) AS place
    FROM (
        SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, count(*) AS plays,
            count(DISTINCT user_id) AS listeners
        FROM facts GROUP BY ALL
    )
)
SELECT this.week_start, this.place::INT AS place, this.song_id, this.plays, this.listeners,
    previous.place AS previous_place,
    count(*) OVER (PARTITION BY this.song_id ORDER BY this.week_start)::INT AS weeks_on_chart
FROM ranked this
LEFT JOIN ranked previous ON previous.song_id = this.song_id AND previous.week_start = this.week_start - 7
WHERE this.place <= 20
