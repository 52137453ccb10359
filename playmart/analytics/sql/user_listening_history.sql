-- Every play, numbered per user and per user and song.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY start_time, songplay_id, song_id, artist_id
    ) AS play_no
    FROM stored_songplays
)
SELECT
    user_id, play_no, start_time, songplay_id, song_id,
    (SELECT min(title) FROM stored_songs AS s WHERE s.song_id = p.song_id) AS title,
    (SELECT min(name) FROM stored_artists AS a WHERE a.artist_id = p.artist_id) AS artist_name,
    nullif(count(song_id) OVER (PARTITION BY user_id, song_id ORDER BY play_no), 0) AS nth_listen
FROM numbered AS p
