-- Of each song's stored and staged row, the one with the higher year; the staged one on a tie.
WITH target AS ({{single_stored_songs}}),
merged AS (
    SELECT DISTINCT ON (song_id) * EXCLUDE (side)
    FROM (SELECT *, 1 AS side FROM ({{dim_songs}}) UNION ALL SELECT *, 2 FROM target)
    ORDER BY year DESC NULLS FIRST, side
)
SELECT *, if(song_id IN (SELECT song_id FROM target), 'updated', 'inserted') AS change
FROM (FROM merged EXCEPT FROM target)
UNION ALL SELECT *, 'unchanged' FROM (FROM merged INTERSECT FROM target)
