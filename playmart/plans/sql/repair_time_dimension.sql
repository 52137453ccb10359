-- The right row of each second that the time table lacks, has wrong or repeats.
WITH proper AS (
    SELECT start_time, {{calendar_fields}}
    FROM (SELECT start_time FROM stored_songplays UNION SELECT start_time FROM stored_time)
),
judged AS (
    SELECT *, CASE
        WHEN start_time NOT IN (SELECT start_time FROM stored_time) THEN 'added'
        WHEN start_time IN (SELECT start_time FROM (FROM stored_time EXCEPT FROM proper))
            THEN 'corrected'
        WHEN start_time IN (SELECT start_time FROM stored_time GROUP BY 1 HAVING count(*) > 1)
            THEN 'deduplicated'
    END AS repair
    FROM proper
)
FROM judged WHERE repair IS NOT NULL
