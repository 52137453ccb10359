-- The size of each star table, and which run writes it if the first stops before the fact table.
SELECT table_name, row_count, row_count AS key_count, written_in_run
FROM (VALUES
    ('users', (SELECT count(*) FROM ({{dim_users}})), 1),
    ('songs', (SELECT count(*) FROM ({{dim_songs}})), 1),
    ('artists', (SELECT count(*) FROM ({{dim_artists}})), 1),
    ('songplays', (SELECT count(*) FROM ({{fact_songplays}})), 2),
    ('time', (SELECT count(*) FROM ({{dim_time}})), 2)
) AS built (table_name, row_count, written_in_run)
