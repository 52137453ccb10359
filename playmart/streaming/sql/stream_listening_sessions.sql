-- Each user's plays, split wherever thirty minutes pass without one.
WITH marked AS (
    SELECT
        *, coalesce(ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) >= 1800000, true) AS opens
    FROM (SELECT DISTINCT userid, ts FROM events_data WHERE page = 'NextSong')
    WHERE userid IS NOT NULL AND ts IS NOT NULL
)
SELECT
    userid AS user_id, epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at,
    count(*) AS play_count
FROM (SELECT *, count_if(opens) OVER (PARTITION BY userid ORDER BY ts) AS run FROM marked)
GROUP BY userid, run
