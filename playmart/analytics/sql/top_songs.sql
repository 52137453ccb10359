-- The ten titles and artist names with the most joined plays.
SELECT
    title AS song_title, name AS artist_name, count(*) AS play_count,
    title || ' - ' || name AS song_and_artist
FROM stored_songplays
JOIN stored_artists USING (artist_id)
JOIN stored_songs USING (song_id)
GROUP BY title, name
ORDER BY play_count DESC, title, name
LIMIT 10
