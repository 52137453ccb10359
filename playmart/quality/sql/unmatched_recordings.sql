-- The played recordings that no catalogue record equals, with their loose spellings.
SELECT
    song, artist, length, count(*) AS play_count,
    lower(trim(song, ' ')) AS loose_song, lower(trim(artist, ' ')) AS loose_artist
FROM events_data
ANTI JOIN song_data ON song = title AND artist = artist_name AND length = duration
WHERE page = 'NextSong'
GROUP BY song, artist, length
