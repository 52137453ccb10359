-- Each session's span, counts and first and last page.
SELECT
    userid AS user_id,
    sessionid AS session_id,
    epoch_ms(min(ts)) AS started_at,
    epoch_ms(max(ts)) AS ended_at,
    count(*) AS action_count,
    count(*) FILTER (page = 'NextSong') AS play_count,
    count(DISTINCT artist) FILTER (page = 'NextSong') AS artist_count,
    first(page ORDER BY ts, page) AS entry_page,
    first(page ORDER BY ts DESC, page) AS exit_page
FROM (SELECT DISTINCT * FROM events_data)
WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY userid, sessionid
