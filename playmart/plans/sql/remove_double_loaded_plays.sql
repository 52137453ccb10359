-- Each distinct stored play with its smallest id.
SELECT min(songplay_id) AS songplay_id, * EXCLUDE (songplay_id), count(*) - 1 AS removed_rows
FROM stored_songplays
GROUP BY ALL
