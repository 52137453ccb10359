-- The rows that each star table refuses in a build, by the first rule that they break.
WITH judged (table_name, problem) AS (
    SELECT 'users', CASE
        WHEN length(firstname) > 100 THEN 'too_long first_name'
        WHEN length(lastname) > 100 THEN 'too_long last_name'
        WHEN length(gender) > 10 THEN 'too_long gender'
        WHEN length(level) > 10 THEN 'too_long level'
    END
    FROM (
        SELECT DISTINCT ON (userid) * FROM events_data
        WHERE page = 'NextSong' AND userid IS NOT NULL
        ORDER BY ts DESC NULLS FIRST, firstname, lastname, gender, level
    )
    UNION ALL
    SELECT 'songs', 'bad_value duration'
    FROM (SELECT song_id FROM song_data EXCEPT SELECT song_id FROM ({{dim_songs}}))
    WHERE song_id IS NOT NULL
    UNION ALL
    SELECT 'artists', problem FROM ({{offered_artists}}) WHERE artist_id IS NOT NULL AND place = 1
    UNION ALL
    SELECT 'songplays', CASE
        WHEN ts IS NULL THEN 'missing_value start_time'
        WHEN userid IS NULL THEN 'missing_value user_id'
        WHEN length(level) > 10 THEN 'too_long level'
    END
    FROM (SELECT DISTINCT * FROM events_data WHERE page = 'NextSong')
)
SELECT
    table_name, split_part(problem, ' ', 1) AS reason, split_part(problem, ' ', 2) AS bad_column,
    count(*) AS record_count
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
