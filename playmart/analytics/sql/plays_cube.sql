-- Plays and listeners for every subset of month, weekday, level and gender.
SELECT
    grouping(month_start, weekday, level, gender)::INTEGER AS rolled_up,
    month_start, weekday, level, gender,
    count(*) AS play_count, count(DISTINCT user_id) AS listeners
FROM (
    SELECT
        date_trunc('month', start_time)::DATE AS month_start,
        dayofweek(start_time)::INTEGER AS weekday, level, user_id,
        (SELECT min(gender) FROM stored_users AS u WHERE u.user_id = p.user_id) AS gender
    FROM stored_songplays AS p
)
GROUP BY CUBE (month_start, weekday, level, gender)
HAVING count(*) > 0
