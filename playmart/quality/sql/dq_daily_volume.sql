-- Each day's plays against the median of its weekday in the seven weeks before.
WITH daily AS (
    SELECT play_date, count(start_time) AS play_count
    FROM ({{play_dates}}) LEFT JOIN stored_songplays ON start_time::DATE = play_date
    GROUP BY play_date
),
compared AS (
    SELECT *, if(count(*) OVER weeks = 7, median(play_count) OVER weeks, NULL)::BIGINT AS baseline
    FROM daily
    WINDOW weeks AS (
        PARTITION BY dayofweek(play_date) ORDER BY play_date
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, CASE
    WHEN baseline IS NULL THEN 'unknown'
    WHEN 2 * play_count > 3 * baseline THEN 'high'
    WHEN 2 * play_count < baseline THEN 'low'
    ELSE 'normal'
END AS verdict
FROM compared
