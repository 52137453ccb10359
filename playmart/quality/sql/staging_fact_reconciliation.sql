-- Per day, the steps from staged plays to fact rows.
WITH plays AS (
    SELECT
        *, row_number() OVER () AS play,
        ts IS NOT NULL AND userid IS NOT NULL AND coalesce(length(level), 0) <= 10 AS is_valid
    FROM events_data
    WHERE page = 'NextSong'
),
counted AS (
    SELECT
        epoch_ms(ts)::DATE AS play_date,
        count(DISTINCT play) AS staged,
        count(*) FILTER (NOT is_valid) AS rejected,
        count(*) FILTER (is_valid AND title IS NULL) AS unmatched,
        count(*) - count(DISTINCT play) AS fanned_out,
        count(DISTINCT (
            ts // 1000, userid, level, song_id, artist_id, sessionid, location, useragent
        )) FILTER (is_valid) AS fact_rows
    FROM plays
    LEFT JOIN song_data
        ON if(is_valid, song, NULL) = title AND artist = artist_name AND length = duration
    GROUP BY play_date
)
SELECT * EXCLUDE (fact_rows), staged - rejected + fanned_out - fact_rows AS collapsed, fact_rows
FROM counted
