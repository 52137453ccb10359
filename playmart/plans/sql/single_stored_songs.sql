-- Each stored song's row with the highest year.
SELECT DISTINCT ON (song_id) * FROM stored_songs
ORDER BY year DESC NULLS FIRST, title, artist_id, duration
