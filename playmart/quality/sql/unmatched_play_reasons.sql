-- How close the catalogue comes to each unmatched recording.
SELECT song, artist, length, CASE
    WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'missing_field'
    WHEN EXISTS (FROM song_data WHERE title = song AND artist_name = artist) THEN 'length_differs'
    WHEN EXISTS (
        FROM song_data
        WHERE lower(trim(title, ' ')) = loose_song AND lower(trim(artist_name, ' ')) = loose_artist
    ) THEN 'spelling_differs'
    WHEN EXISTS (FROM song_data WHERE lower(trim(artist_name, ' ')) = loose_artist)
        THEN 'unknown_title'
    ELSE 'unknown_artist'
END AS reason, play_count
FROM ({{unmatched_recordings}})
