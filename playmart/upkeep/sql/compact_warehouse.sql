-- The rows of each table, which merging its files must not change.
SELECT *, 0::BIGINT AS stale_files
FROM (
    SELECT 'events_data', count(*), count(DISTINCT events_data) FROM events_data
    UNION ALL SELECT 'songplays', count(*), count(DISTINCT stored_songplays) FROM stored_songplays
    UNION ALL SELECT 'rejected_plays', count(*), count(DISTINCT play) FROM ({{refused_plays}}) AS play
) AS counted (table_name, row_count, distinct_rows)
