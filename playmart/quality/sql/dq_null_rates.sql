-- Nulls and blanks in every column of the staged plays and the staged catalogue.
WITH cells AS (
    SELECT 'plays' AS source, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM events_data WHERE page = 'NextSong')
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'catalogue', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM song_data)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
checked AS (
    SELECT if(table_name = 'song_data', 'catalogue', 'plays') AS source, column_name
    FROM information_schema.columns
    WHERE table_name IN ('events_data', 'song_data')
)
SELECT
    source, column_name,
    count(cells.source) AS row_count,
    count(cells.source) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
    null_count / nullif(row_count, 0) AS null_rate,
    column_name NOT IN ('userid', 'ts', 'song_id', 'artist_id') OR 1000 * null_count <= row_count
        AS passed
FROM checked LEFT JOIN cells USING (source, column_name)
GROUP BY source, column_name
