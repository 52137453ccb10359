-- The join of plays and users after the staged plays above the high-water mark have been added.
WITH songplays AS (
    FROM stored_songplays
    UNION ALL BY NAME
    FROM ({{fact_songplays}})
    WHERE start_time > coalesce((SELECT max(start_time) FROM stored_songplays), '-infinity')
),
users AS (FROM stored_users)
FROM ({{plays_by_both_levels}})
