-- The checks of the stored tables, beside those of the merged tables.
WITH new_users AS MATERIALIZED ({{upsert_users}}),
new_songs AS MATERIALIZED ({{upsert_songs}}),
new_artists AS MATERIALIZED (FROM ({{sync_artists}}) WHERE change <> 'deleted'),
new_plays AS MATERIALIZED (
    FROM stored_songplays
    UNION ALL BY NAME
    SELECT
        *,
        (SELECT coalesce(max(songplay_id), 0) FROM stored_songplays) + row_number() OVER ()
            AS songplay_id
    FROM ({{merge_late_plays}})
),
new_time AS MATERIALIZED (
    SELECT start_time FROM stored_time UNION SELECT start_time FROM new_plays
)
SELECT check_id, earlier.observed AS observed_before, later.observed AS observed_after, later.passed
FROM ({{quality_gate}}) AS earlier
JOIN (
    WITH stored_users AS (FROM new_users), stored_songs AS (FROM new_songs),
    stored_artists AS (FROM new_artists), stored_songplays AS (FROM new_plays),
    stored_time AS (FROM new_time)
    FROM ({{quality_gate}})
) AS later USING (check_id)
