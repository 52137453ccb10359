-- What one incremental run reports, given all runs' `staged` events and `candidates` for the fact.
WITH events_data AS (FROM staged WHERE run_no <= (FROM this_run)),
stored_users AS MATERIALIZED ({{dim_users}}),
stored_songplays AS MATERIALIZED (
    SELECT row_number() OVER () AS songplay_id, * EXCLUDE (run_no, is_new)
    FROM candidates
    WHERE is_new AND run_no <= (FROM this_run)
),
stored_time AS (SELECT start_time, {{calendar_fields}} FROM stored_songplays GROUP BY start_time)
SELECT
    (FROM this_run) AS run_no,
    (SELECT count(*) FROM staged WHERE run_no = (FROM this_run)) AS staged_rows,
    (SELECT count(*) FROM candidates WHERE run_no = (FROM this_run) AND is_new) AS added_plays,
    (SELECT count(*) FROM candidates WHERE run_no = (FROM this_run) AND NOT is_new) AS passed_over,
    (SELECT max(start_time) FROM stored_songplays) AS high_water,
    (SELECT count(*) FROM stored_users WHERE level = 'paid') AS paid_users,
    (SELECT list(observed ORDER BY check_id) FROM ({{quality_gate}})) AS observed
