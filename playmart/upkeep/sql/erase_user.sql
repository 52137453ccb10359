-- The rows of each table and quarantine before and after erasing the users who asked for it.
WITH held (table_name, named) AS (
    SELECT 'events_data', [userid::VARCHAR] FROM events_data
    UNION ALL SELECT 'archived_events', [userid::VARCHAR] FROM archived_events
    UNION ALL SELECT 'songplays', [user_id::VARCHAR] FROM stored_songplays
    UNION ALL SELECT 'users', [user_id::VARCHAR] FROM stored_users
    UNION ALL SELECT 'rejected_plays', [userid::VARCHAR] FROM ({{refused_plays}})
    UNION ALL SELECT DISTINCT 'rejected_users', [userid::VARCHAR]
        FROM events_data ANTI JOIN ({{dim_users}}) ON userid = user_id
        WHERE page = 'NextSong' AND userid IS NOT NULL
    UNION ALL SELECT 'rejected_lines', regexp_extract_all(body, '"userId": *"?(-?\d+)', 1)
        FROM log_lines JOIN ({{load_error_report}}) USING (file_path, line_no)
        WHERE source = 'logs'
),
judged AS (
    SELECT table_name, list_intersect(named, wanted) AS erased
    FROM held, (
        SELECT coalesce(list(user_id::VARCHAR), []) AS wanted
        FROM erasure_requests WHERE user_id IS NOT NULL
    )
),
names AS (
    SELECT unnest([
        'events_data', 'archived_events', 'songplays', 'users',
        'rejected_plays', 'rejected_users', 'rejected_lines'
    ]) AS table_name
)
SELECT
    table_name, count(erased) AS rows_before, count(*) FILTER (len(erased) = 0) AS rows_after,
    coalesce(len(list_distinct(flatten(list(erased)))), 0) AS users_erased
FROM names LEFT JOIN judged USING (table_name)
GROUP BY table_name
