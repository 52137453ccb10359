-- How recent three tables were at the start of 2025-01-20.
WITH times (table_name, moment) AS (
    SELECT 'events_data', epoch_ms(ts // 1000 * 1000) FROM events_data
    UNION ALL SELECT 'stored_songplays', date_trunc('second', start_time) FROM stored_songplays
    UNION ALL SELECT 'stored_time', date_trunc('second', start_time) FROM stored_time
),
ages AS (SELECT *, date_diff('second', moment, TIMESTAMP '2025-01-20') AS age FROM times)
SELECT
    table_name,
    max(moment) FILTER (age >= 0) AS latest,
    min(age) FILTER (age >= 0) AS lag_seconds,
    count(*) FILTER (age BETWEEN 0 AND 86400) AS recent_rows,
    count(*) FILTER (age < 0) AS future_rows,
    recent_rows > 0 AS passed
FROM unnest(['events_data', 'stored_songplays', 'stored_time']) AS checked (table_name)
LEFT JOIN ages USING (table_name)
GROUP BY table_name
