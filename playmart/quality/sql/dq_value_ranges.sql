-- How many values of seven staged columns lie outside their range.
WITH tests (column_name, holds) AS (
    SELECT 'year', nullif(year, 0) BETWEEN 1900 AND 2030 FROM song_data
    UNION ALL SELECT 'artist_latitude', artist_latitude BETWEEN -90 AND 90 FROM song_data
    UNION ALL SELECT 'artist_longitude', artist_longitude BETWEEN -180 AND 180 FROM song_data
    UNION ALL SELECT 'duration', duration BETWEEN 1 AND 86400 FROM song_data
    UNION ALL SELECT 'length', length BETWEEN 1 AND 86400 FROM events_data
    UNION ALL SELECT 'status', status BETWEEN 100 AND 599 FROM events_data
    UNION ALL
    SELECT 'registration', if(ts IS NULL, NULL, registration BETWEEN 0 AND ts) FROM events_data
)
SELECT
    column_name, count(holds) AS tested, count(*) FILTER (NOT holds) AS violations,
    violations = 0 AS passed
FROM unnest([
    'year', 'artist_latitude', 'artist_longitude', 'duration', 'length', 'status', 'registration'
]) AS checked (column_name)
LEFT JOIN tests USING (column_name)
GROUP BY column_name
