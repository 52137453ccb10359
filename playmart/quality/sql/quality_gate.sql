-- The fifteen checks: five table sizes, then the offending rows or keys of the other ten.
WITH checks (check_id, description, size) AS (VALUES
    (1, 'songplays is not empty', (SELECT count(*) FROM stored_songplays)),
    (2, 'users is not empty', (SELECT count(*) FROM stored_users)),
    (3, 'songs is not empty', (SELECT count(*) FROM stored_songs)),
    (4, 'artists is not empty', (SELECT count(*) FROM stored_artists)),
    (5, 'time is not empty', (SELECT count(*) FROM stored_time)),
    (6, 'each user_id of songplays is in users', NULL),
    (7, 'each non-null song_id of songplays is in songs', NULL),
    (8, 'each non-null artist_id of songplays is in artists', NULL),
    (9, 'each start_time of songplays is in time', NULL),
    (10, 'each artist_id of songs is in artists', NULL),
    (11, 'user_id is unique in users', NULL),
    (12, 'song_id is unique in songs', NULL),
    (13, 'artist_id is unique in artists', NULL),
    (14, 'start_time is unique in time', NULL),
    (15, 'songplay_id is unique in songplays', NULL)
),
offences AS (
    SELECT check_id, sum(if(check_id <= 10, row_count, 1))::BIGINT AS found
    FROM ({{dq_offending_keys}})
    GROUP BY check_id
)
SELECT
    check_id, description, coalesce(size, found, 0) AS observed,
    (observed > 0) = (check_id <= 5) AS passed
FROM checks LEFT JOIN offences USING (check_id)
