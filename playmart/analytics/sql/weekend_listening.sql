-- An example of an analyst's SQL, which Spark and DuckDB both run: how much of each decade's music
-- the subscribers of each level play at weekends, and by how many artists.
-- Plays are counted before each join, so a hit or a shared account enters it as few rows.
WITH subscribers AS (SELECT user_id, min(level) AS current_level FROM users GROUP BY user_id),
releases AS (
    SELECT song_id, CAST(nullif(max(year) - max(year) % 10, 0) AS INTEGER) AS decade
    FROM songs
    GROUP BY song_id
),
performers AS (SELECT artist_id, min(name) AS artist_name FROM artists GROUP BY artist_id),
moments AS (
    SELECT start_time, bool_or(weekday IN (0, 6)) AS at_weekend FROM time GROUP BY start_time
),
per_second AS (
    SELECT start_time, user_id, song_id, artist_id, count(*) AS plays FROM songplays GROUP BY ALL
),
per_user AS (
    SELECT user_id, song_id, artist_id, at_weekend, sum(plays) AS plays
    FROM per_second JOIN moments USING (start_time)
    GROUP BY ALL
),
per_level AS (
    SELECT current_level, song_id, artist_id, at_weekend, sum(plays) AS plays
    FROM per_user JOIN subscribers USING (user_id)
    GROUP BY ALL
)
SELECT
    current_level,
    decade,
    CAST(sum(plays) AS BIGINT) AS play_count,
    CAST(sum(if(at_weekend, plays, 0)) AS BIGINT) AS weekend_plays,
    count(DISTINCT artist_name) AS artist_count
FROM per_level JOIN releases USING (song_id) JOIN performers USING (artist_id)
GROUP BY ALL
