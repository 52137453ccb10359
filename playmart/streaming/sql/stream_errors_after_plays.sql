-- Each error with its session's latest play of the ten minutes up to it.
SELECT DISTINCT ON (user_id, session_id, error_ts)
    e.userid AS user_id, e.sessionid AS session_id, e.ts AS error_ts,
    p.ts AS play_ts, p.song, p.artist
FROM events_data AS e
LEFT JOIN events_data AS p
    ON p.page = 'NextSong' AND p.userid = e.userid AND p.sessionid = e.sessionid
    AND p.ts BETWEEN e.ts - 600000 AND e.ts
WHERE e.page = 'Error' AND e.userid IS NOT NULL AND e.sessionid IS NOT NULL AND e.ts IS NOT NULL
ORDER BY p.ts DESC, p.song, p.artist
