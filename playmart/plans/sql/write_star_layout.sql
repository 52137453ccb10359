-- What laying out the stored tables must preserve. The number of files is free.
SELECT *, 0::BIGINT AS unsorted_rows
FROM (
    SELECT 'songplays', count(*), count(DISTINCT songplay_id) FROM stored_songplays
    UNION ALL SELECT 'users', count(*), count(DISTINCT user_id) FROM stored_users
    UNION ALL SELECT 'songs', count(*), count(DISTINCT song_id) FROM stored_songs
    UNION ALL SELECT 'artists', count(*), count(DISTINCT artist_id) FROM stored_artists
    UNION ALL SELECT 'time', count(*), count(DISTINCT start_time) FROM stored_time
) AS sizes (table_name, row_count, key_count)
