-- The distinct listeners of the 1, 7 and 28 days up to every day.
WITH visits AS (
    SELECT DISTINCT
        user_id, start_time::DATE AS day,
        min(start_time::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM stored_songplays
)
SELECT
    play_date,
    count(DISTINCT user_id) FILTER (day = play_date) AS active_1d,
    count(DISTINCT user_id) FILTER (day > play_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d,
    count(DISTINCT user_id) FILTER (first_day = play_date) AS new_listeners
FROM ({{play_dates}}) LEFT JOIN visits ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
