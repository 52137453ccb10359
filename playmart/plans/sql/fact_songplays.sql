-- The fact rows of the staged plays, without their generated ids.
SELECT DISTINCT
    start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id, location,
    useragent AS user_agent
FROM ({{valid_plays}})
LEFT JOIN song_data ON song = title AND artist = artist_name AND length = duration
