-- Each song's record with the highest year. A duration is rounded from its shortest text.
SELECT * REPLACE (try_cast(duration::VARCHAR AS DECIMAL(10, 5)) AS duration)
FROM (
    SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration
    FROM song_data
    ORDER BY year DESC NULLS FIRST, title, artist_id, duration
)
WHERE song_id IS NOT NULL
    AND (duration IS NULL OR try_cast(duration::VARCHAR AS DECIMAL(10, 5)) IS NOT NULL)
