-- Distinct plays and their listeners per hour and level.
SELECT
    date_trunc('hour', epoch_ms(ts)) AS hour_start, level, count(*) AS play_count,
    count(DISTINCT userid) AS listeners
FROM (SELECT DISTINCT * FROM events_data)
WHERE page = 'NextSong' AND ts IS NOT NULL
GROUP BY ALL
