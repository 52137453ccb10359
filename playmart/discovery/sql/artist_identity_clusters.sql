-- Each artist id with all that it reaches through shared songs and loosely equal names.
WITH RECURSIVE traits AS (
    SELECT DISTINCT artist_id, unnest([
        'song ' || song_id, 'name ' || nullif(lower(trim(artist_name, ' ')), '')
    ]) AS trait
    FROM song_data
    WHERE artist_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.artist_id AS here, b.artist_id AS there
    FROM traits AS a JOIN traits AS b USING (trait)
),
reach (artist_id, here) AS (
    SELECT artist_id, artist_id FROM traits
    UNION
    SELECT artist_id, there FROM reach JOIN links USING (here)
)
SELECT artist_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY artist_id
