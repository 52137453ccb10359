-- The staged plays that the fact table takes.
SELECT *, make_timestamp(ts // 1000 * 1000000) AS start_time
FROM events_data
WHERE page = 'NextSong' AND ts IS NOT NULL AND userid IS NOT NULL
    AND coalesce(length(level), 0) <= 10
