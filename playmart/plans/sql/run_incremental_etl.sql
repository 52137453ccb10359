-- Three incremental runs over the raw logs. A play is new if it is later than all of earlier runs.
WITH lines AS (
    SELECT *, 1 + (file_path >= 'logs/2025/01/2025-01-27')::INT + (file_path >= 'logs/2025/02')::INT AS n
    FROM log_lines
),
staged AS MATERIALIZED (
    (WITH log_lines AS (FROM lines WHERE n = 1) SELECT 1 AS run_no, * FROM ({{stage_event_logs}}))
    UNION ALL (WITH log_lines AS (FROM lines WHERE n = 2) SELECT 2, * FROM ({{stage_event_logs}}))
    UNION ALL (WITH log_lines AS (FROM lines WHERE n = 3) SELECT 3, * FROM ({{stage_event_logs}}))
),
song_data AS MATERIALIZED ({{stage_song_files}}),
stored_songs AS MATERIALIZED ({{dim_songs}}),
stored_artists AS MATERIALIZED ({{dim_artists}}),
facts AS MATERIALIZED (
    (WITH events_data AS (FROM staged WHERE run_no = 1) SELECT 1 AS run_no, * FROM ({{fact_songplays}}))
    UNION ALL (WITH events_data AS (FROM staged WHERE run_no = 2) SELECT 2, * FROM ({{fact_songplays}}))
    UNION ALL (WITH events_data AS (FROM staged WHERE run_no = 3) SELECT 3, * FROM ({{fact_songplays}}))
),
candidates AS MATERIALIZED (
    SELECT *, coalesce(start_time > max(start_time) OVER earlier, true) AS is_new
    FROM facts
    WINDOW earlier AS (ORDER BY run_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
(WITH this_run AS (SELECT 1) FROM ({{incremental_run}}))
UNION ALL (WITH this_run AS (SELECT 2) FROM ({{incremental_run}}))
UNION ALL (WITH this_run AS (SELECT 3) FROM ({{incremental_run}}))
