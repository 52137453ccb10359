-- One profile per listener.
WITH runs AS (
    SELECT user_id, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS run
    FROM (SELECT DISTINCT user_id, start_time::DATE AS day FROM stored_songplays)
),
streaks AS (
    SELECT user_id, max(streak) AS longest_streak
    FROM (SELECT user_id, count(*) AS streak FROM runs GROUP BY user_id, run)
    GROUP BY user_id
),
favourites AS (
    SELECT DISTINCT ON (user_id) user_id, artist_id AS top_artist_id
    FROM stored_songplays
    WHERE artist_id IS NOT NULL
    GROUP BY user_id, artist_id
    ORDER BY count(*) DESC, artist_id
)
SELECT
    user_id, count(*) AS play_count, count(DISTINCT song_id) AS songs_played,
    min(start_time) AS first_play, max(start_time) AS last_play,
    count(DISTINCT start_time::DATE) AS active_days, longest_streak, top_artist_id,
    count(*) FILTER (level = 'paid') / count(*) AS paid_share
FROM stored_songplays JOIN streaks USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY ALL
