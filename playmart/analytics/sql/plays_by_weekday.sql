-- Joined plays per stored weekday. 1970-01-04 was a Sunday.
SELECT
    weekday,
    if(weekday BETWEEN 0 AND 6, dayname(DATE '1970-01-04' + weekday), NULL) AS day_name,
    count(*) AS play_count
FROM stored_songplays JOIN stored_time USING (start_time)
GROUP BY ALL
ORDER BY ALL
