-- The ten user rows with the most joined plays.
SELECT user_id, first_name || ' ' || last_name AS full_name, level, count(*) AS play_count
FROM stored_users JOIN (SELECT user_id FROM stored_songplays) USING (user_id)
GROUP BY user_id, first_name, last_name, level
ORDER BY play_count DESC, user_id, full_name, level
LIMIT 10
