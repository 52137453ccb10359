-- Each stored play without ids, with the one pair of ids that its archived copies offer, if any.
WITH offers AS (
    SELECT DISTINCT
        make_timestamp(ts // 1000 * 1000000) AS second, userid, sessionid, song_id, artist_id
    FROM archived_events
    LEFT JOIN song_data ON song = title AND artist = artist_name AND length = duration
    WHERE page = 'NextSong'
),
found AS (
    SELECT
        second, userid, sessionid, count(*) AS pairs,
        if(count(*) = 1, min(song_id), NULL) AS new_song,
        if(count(*) = 1, min(artist_id), NULL) AS new_artist
    FROM offers
    GROUP BY ALL
)
SELECT
    stored_songplays.* REPLACE (new_song AS song_id, new_artist AS artist_id),
    CASE
        WHEN pairs IS NULL THEN 'no_copy' WHEN pairs > 1 THEN 'ambiguous'
        WHEN coalesce(new_song, new_artist) IS NULL THEN 'no_song' ELSE 'filled'
    END AS outcome
FROM stored_songplays
LEFT JOIN found ON second = start_time AND userid = user_id AND sessionid IS NOT DISTINCT FROM session_id
WHERE stored_songplays.song_id IS NULL AND stored_songplays.artist_id IS NULL
