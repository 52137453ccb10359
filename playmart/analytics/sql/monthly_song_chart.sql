-- Each month's top twenty songs, with their rank the month before.
WITH ranked AS (
    SELECT
        date_trunc('month', start_time)::DATE AS month_start, song_id, count(*) AS play_count,
        row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, song_id) AS place
    FROM stored_songplays
    WHERE song_id IS NOT NULL
    GROUP BY month_start, song_id
)
SELECT
    this.month_start, this.place::INTEGER AS chart_rank, this.song_id, this.play_count,
    earlier.place AS previous_rank,
    (count(*) OVER (PARTITION BY this.song_id ORDER BY this.month_start))::INTEGER
        AS months_on_chart
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.song_id = this.song_id AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
WHERE this.place <= 20
