-- The checks before a full repair, and after it: every distinct play and every known or used key
-- has one row, and only songs without any artist remain at fault.
WITH repaired (check_id, observed_after) AS (
    SELECT 1, count(*) FROM ({{remove_double_loaded_plays}})
    UNION ALL SELECT 2, count(DISTINCT user_id)
    FROM (FROM stored_users UNION ALL BY NAME FROM stored_songplays)
    UNION ALL SELECT 3, count(DISTINCT song_id)
    FROM (FROM stored_songs UNION ALL BY NAME FROM stored_songplays)
    UNION ALL SELECT 4, count(DISTINCT artist_id)
    FROM (
        FROM stored_artists
        UNION ALL BY NAME FROM stored_songplays
        UNION ALL BY NAME FROM ({{single_stored_songs}})
    )
    UNION ALL SELECT 5, count(DISTINCT start_time)
    FROM (FROM stored_time UNION ALL BY NAME FROM stored_songplays)
    UNION ALL SELECT 10, count(song_id) FILTER (artist_id IS NULL)
    FROM (
        FROM ({{single_stored_songs}})
        UNION ALL BY NAME
        SELECT song_id, min(artist_id) AS artist_id
        FROM stored_songplays ANTI JOIN stored_songs USING (song_id)
        GROUP BY song_id
    )
)
SELECT
    check_id, observed AS observed_before, coalesce(observed_after, 0) AS observed_after,
    (coalesce(observed_after, 0) > 0) = (check_id <= 5) AS passed
FROM ({{quality_gate}}) LEFT JOIN repaired USING (check_id)
