-- Stored id pairs with one id missing, or whose song is credited only to other artists.
SELECT
    song_id, artist_id,
    CASE
        WHEN song_id IS NULL THEN 'no_song'
        WHEN artist_id IS NULL THEN 'no_artist'
        ELSE 'other_artist'
    END AS problem,
    count(*) AS play_count
FROM stored_songplays AS p
WHERE (song_id IS NULL) <> (artist_id IS NULL)
    OR (SELECT bool_and(s.artist_id <> p.artist_id) FROM stored_songs s WHERE s.song_id = p.song_id)
GROUP BY song_id, artist_id
