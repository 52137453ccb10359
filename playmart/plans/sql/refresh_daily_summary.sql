-- Distinct plays and listeners per day and level over stored and staged plays together.
WITH plays AS (
    SELECT start_time, user_id, session_id, level, bool_and(staged) AS is_new
    FROM (
        SELECT start_time, user_id, session_id, level, false AS staged FROM stored_songplays
        UNION ALL
        SELECT start_time, userid, sessionid, level, true FROM ({{valid_plays}})
    )
    GROUP BY ALL
)
SELECT
    start_time::DATE AS play_date, level, count(*) AS play_count,
    count(DISTINCT user_id) AS listeners, bool_or(is_new) AS changed
FROM plays
GROUP BY ALL
