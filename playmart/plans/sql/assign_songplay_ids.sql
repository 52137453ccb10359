-- The stored plays numbered from 0 in time order.
SELECT
    row_number() OVER (ORDER BY start_time, user_id, songplay_id) - 1 AS new_id,
    songplay_id AS old_id, start_time, user_id
FROM stored_songplays
