-- Every day from the first stored play to the last.
SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS play_date
FROM (
    SELECT min(start_time)::DATE AS first_day, max(start_time)::DATE AS last_day
    FROM stored_songplays
)
