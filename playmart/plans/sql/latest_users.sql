-- Each user's latest play, if its values fit the user table.
SELECT *
FROM (
    SELECT DISTINCT ON (userid)
        userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level,
        ts AS last_ts
    FROM events_data
    WHERE page = 'NextSong' AND userid IS NOT NULL
    ORDER BY ts DESC NULLS FIRST, firstname, lastname, gender, level
)
WHERE greatest(0, length(first_name), length(last_name)) <= 100
    AND greatest(0, length(gender), length(level)) <= 10
