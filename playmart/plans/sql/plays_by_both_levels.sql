-- Plays by the level at which they were played and their user's present one. Spark runs this too.
SELECT
    songplays.level AS play_level, users.level AS user_level, count(*) AS play_count,
    count(DISTINCT user_id) AS listeners, max(start_time) AS last_play
FROM songplays JOIN users USING (user_id)
GROUP BY ALL
