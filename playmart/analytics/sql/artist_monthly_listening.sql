-- Each artist's plays, listeners, listening time and share per month.
SELECT
    date_trunc('month', start_time)::DATE AS month_start,
    artist_id,
    count(*) AS play_count,
    count(*) FILTER (level = 'paid') AS paid_plays,
    count(DISTINCT user_id) AS listeners,
    coalesce(sum(longest), 0)::DECIMAL(20, 5) AS listening_seconds,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS play_share
FROM stored_songplays
LEFT JOIN (SELECT song_id, max(duration) AS longest FROM stored_songs GROUP BY 1) USING (song_id)
WHERE artist_id IS NOT NULL
GROUP BY month_start, artist_id
