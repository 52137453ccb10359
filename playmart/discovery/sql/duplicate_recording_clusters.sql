-- Each song id with all that it reaches through records of one title and name within two seconds.
WITH RECURSIVE records AS (
    SELECT
        song_id, lower(trim(title, ' ')) AS title, lower(trim(artist_name, ' ')) AS name, duration
    FROM song_data
    WHERE isfinite(duration)
),
links AS (
    SELECT DISTINCT a.song_id AS here, b.song_id AS there
    FROM records AS a JOIN records AS b USING (title, name)
    WHERE abs(a.duration - b.duration) <= 2 AND a.song_id <> b.song_id
),
reach (song_id, here) AS (
    SELECT here, here FROM links
    UNION
    SELECT song_id, there FROM reach JOIN links USING (here)
)
SELECT
    song_id, min(here) AS cluster_id, count(*) AS cluster_size,
    coalesce(sum(plays), 0)::BIGINT AS cluster_plays
FROM reach
LEFT JOIN (SELECT song_id AS here, count(*) AS plays FROM stored_songplays GROUP BY 1) USING (here)
GROUP BY song_id
