-- The key values that fail the foreign-key checks (6 to 10) and the duplicate checks (11 to 15).
WITH offenders (check_id, key_value, whole_row) AS (
    SELECT 6, user_id::VARCHAR, to_json(p)
    FROM stored_songplays AS p ANTI JOIN stored_users USING (user_id)
    UNION ALL SELECT 7, song_id, to_json(p)
    FROM stored_songplays AS p ANTI JOIN stored_songs USING (song_id) WHERE song_id IS NOT NULL
    UNION ALL SELECT 8, artist_id, to_json(p)
    FROM stored_songplays AS p ANTI JOIN stored_artists USING (artist_id)
    WHERE artist_id IS NOT NULL
    UNION ALL SELECT 9, strftime(start_time, '%Y-%m-%d %H:%M:%S.%f'), to_json(p)
    FROM stored_songplays AS p ANTI JOIN stored_time USING (start_time)
    UNION ALL SELECT 10, artist_id, to_json(s)
    FROM stored_songs AS s ANTI JOIN stored_artists USING (artist_id)
    UNION ALL SELECT 11, user_id::VARCHAR, to_json(u) FROM stored_users AS u
    UNION ALL SELECT 12, song_id, to_json(s) FROM stored_songs AS s
    UNION ALL SELECT 13, artist_id, to_json(a) FROM stored_artists AS a
    UNION ALL SELECT 14, strftime(start_time, '%Y-%m-%d %H:%M:%S.%f'), to_json(t)
    FROM stored_time AS t
    UNION ALL SELECT 15, songplay_id::VARCHAR, to_json(p) FROM stored_songplays AS p
)
SELECT check_id, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM offenders
GROUP BY check_id, key_value
HAVING check_id <= 10 OR count(*) > 1
