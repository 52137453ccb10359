-- Each song's ten neighbours by the Jaccard index of their sessions, from all pairs in a session.
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, song_id FROM stored_songplays)
    WHERE session_id IS NOT NULL AND song_id IS NOT NULL
),
pairs AS (
    SELECT
        a.song_id, b.song_id AS other_song_id, count(*) AS shared_sessions,
        count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM held AS a JOIN held AS b USING (user_id, session_id)
    WHERE a.song_id <> b.song_id
    GROUP BY a.song_id, b.song_id, a.sessions, b.sessions
    HAVING count(*) >= 2
)
SELECT
    song_id,
    (row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, other_song_id))::INTEGER
        AS similar_rank,
    other_song_id, shared_sessions, similarity
FROM pairs
QUALIFY similar_rank <= 10
