-- Reach, sessions, variety and plays per listener at each level.
SELECT
    level,
    count(*) AS play_count,
    count(DISTINCT user_id) AS listeners,
    count(DISTINCT (user_id, session_id)) FILTER (session_id IS NOT NULL) AS sessions,
    count(DISTINCT (user_id, start_time::DATE)) AS listener_days,
    count(DISTINCT song_id) AS songs_played,
    play_count / listeners AS mean_plays,
    median(user_plays) FILTER (place = 1) AS median_plays
FROM (
    SELECT *, count(*) OVER listener AS user_plays, row_number() OVER listener AS place
    FROM stored_songplays
    WINDOW listener AS (PARTITION BY level, user_id)
)
GROUP BY level
