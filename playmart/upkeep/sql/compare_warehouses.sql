-- The keys and rows of each star table by how the stored one differs from a rebuild of the archive.
WITH events_data AS (FROM archived_events),
plays AS (
    SELECT true AS is_old, * EXCLUDE (songplay_id) FROM stored_songplays
    UNION ALL SELECT false, * FROM ({{fact_songplays}})
),
users AS (SELECT true AS is_old, * FROM stored_users UNION ALL SELECT false, * FROM ({{dim_users}})),
songs AS (SELECT true AS is_old, * FROM stored_songs UNION ALL SELECT false, * FROM ({{dim_songs}})),
artists AS (
    SELECT true AS is_old, * FROM stored_artists UNION ALL SELECT false, * FROM ({{dim_artists}})
),
seconds AS (SELECT true AS is_old, * FROM stored_time UNION ALL SELECT false, * FROM ({{dim_time}})),
listed (table_name, is_old, key, whole) AS (
    SELECT 'songplays', is_old, json_array(start_time, user_id, session_id),
        json_array(*COLUMNS(* EXCLUDE is_old)) FROM plays
    UNION ALL SELECT 'users', is_old, to_json(user_id), json_array(*COLUMNS(* EXCLUDE is_old)) FROM users
    UNION ALL SELECT 'songs', is_old, to_json(song_id), json_array(*COLUMNS(* EXCLUDE is_old)) FROM songs
    UNION ALL SELECT 'artists', is_old, to_json(artist_id),
        json_array(*COLUMNS(* EXCLUDE is_old)) FROM artists
    UNION ALL SELECT 'time', is_old, to_json(start_time),
        json_array(*COLUMNS(* EXCLUDE is_old)) FROM seconds
),
keys AS (
    SELECT
        table_name, count(*) FILTER (is_old) AS stored, count(*) FILTER (NOT is_old) AS rebuilt,
        count(DISTINCT (whole, is_old)) < 2 * count(DISTINCT whole) AS differs
    FROM listed
    GROUP BY table_name, key
)
SELECT
    table_name,
    CASE
        WHEN rebuilt = 0 THEN 'only_stored' WHEN stored = 0 THEN 'only_rebuilt'
        WHEN differs THEN 'changed' WHEN stored != rebuilt THEN 'repeated' ELSE 'same'
    END AS status,
    count(*) AS key_count, sum(stored)::BIGINT AS stored_rows, sum(rebuilt)::BIGINT AS rebuilt_rows
FROM keys
GROUP BY ALL
