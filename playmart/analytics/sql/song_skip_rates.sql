-- How often each song is followed in its session within thirty seconds.
WITH waits AS (
    SELECT *, lead(ts) OVER (PARTITION BY userid, sessionid ORDER BY ts, song, artist) - ts AS wait
    FROM (
        SELECT DISTINCT userid, sessionid, ts, song, artist FROM events_data WHERE page = 'NextSong'
    )
    WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
)
SELECT
    song, artist, count(*) AS judged_plays, count(*) FILTER (wait < 30000) AS skipped_plays,
    skipped_plays / judged_plays AS skip_rate
FROM waits
WHERE wait IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
GROUP BY song, artist
