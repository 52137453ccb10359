-- Joined plays per stored hour.
SELECT hour, count(*) AS play_count
FROM stored_songplays JOIN stored_time USING (start_time)
GROUP BY ALL
ORDER BY ALL
