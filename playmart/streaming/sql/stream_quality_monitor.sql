-- Each hour's plays without a user or without a catalogue match.
SELECT
    date_trunc('hour', epoch_ms(ts)) AS hour_start,
    count(*) AS play_count,
    count(*) FILTER (userid IS NULL) AS missing_user,
    count(*) FILTER (title IS NULL) AS unmatched,
    count(ts) = 0 OR missing_user > 0 OR 10 * unmatched > 3 * play_count AS alert
FROM events_data
LEFT JOIN (SELECT DISTINCT title, artist_name, duration FROM song_data)
    ON song = title AND artist = artist_name AND length = duration
WHERE page = 'NextSong'
GROUP BY hour_start
