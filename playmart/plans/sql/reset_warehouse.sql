-- The columns of the seven tables, with the rows that a reset takes away.
WITH sizes (given, rows_before) AS (VALUES
    ('events_data', (SELECT count(*) FROM events_data)),
    ('song_data', (SELECT count(*) FROM song_data)),
    ('stored_songplays', (SELECT count(*) FROM stored_songplays)),
    ('stored_users', (SELECT count(*) FROM stored_users)),
    ('stored_songs', (SELECT count(*) FROM stored_songs)),
    ('stored_artists', (SELECT count(*) FROM stored_artists)),
    ('stored_time', (SELECT count(*) FROM stored_time))
)
SELECT
    replace(given, 'stored_', '') AS table_name,
    column_name,
    ordinal_position::INTEGER AS ordinal,
    starts_with(given, 'stored_') AND ordinal <= if(given = 'stored_songplays', 3, 1) AS required,
    rows_before,
    0::BIGINT AS rows_after
FROM sizes JOIN information_schema.columns AS listed ON listed.table_name = given
