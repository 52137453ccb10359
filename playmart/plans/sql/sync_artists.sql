-- The staged artists, and the other stored ones, which are deleted unless something names them.
WITH target AS (SELECT DISTINCT ON (artist_id) * FROM stored_artists ORDER BY ALL),
incoming AS ({{dim_artists}}),
in_use AS (
    SELECT artist_id FROM song_data
    UNION SELECT artist_id FROM stored_songs
    UNION SELECT artist_id FROM stored_songplays
)
SELECT *, if(artist_id IN (SELECT artist_id FROM target), 'updated', 'inserted') AS change
FROM (FROM incoming EXCEPT FROM target)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM target)
UNION ALL
SELECT *, if(artist_id IN (FROM in_use), 'unchanged', 'deleted')
FROM target ANTI JOIN incoming USING (artist_id)
