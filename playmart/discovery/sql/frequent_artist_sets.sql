-- The sets of two to four artists in at least five sessions, from all such subsets of each session.
WITH RECURSIVE held AS (
    SELECT DISTINCT user_id, session_id, artist_id
    FROM stored_songplays
    WHERE session_id IS NOT NULL AND artist_id IS NOT NULL
),
subsets (user_id, session_id, artist_ids) AS (
    SELECT user_id, session_id, [artist_id] FROM held
    UNION ALL
    SELECT user_id, session_id, list_append(artist_ids, artist_id)
    FROM subsets JOIN held USING (user_id, session_id)
    WHERE artist_id > artist_ids[-1] AND len(artist_ids) < 4
)
SELECT
    artist_ids, len(artist_ids)::INTEGER AS set_size, count(*) AS session_count,
    count(*) / (SELECT count(DISTINCT (user_id, session_id)) FROM held) AS support
FROM subsets
WHERE len(artist_ids) >= 2
GROUP BY artist_ids
HAVING count(*) >= 5
