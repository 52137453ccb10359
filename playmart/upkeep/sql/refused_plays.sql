-- The staged plays that the fact table refuses.
FROM events_data WHERE page = 'NextSong' AND (ts IS NULL OR userid IS NULL OR length(level) > 10)
