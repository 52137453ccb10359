-- The checks of a star schema built from the raw JSON, whose tables hide the given ones.
WITH events_data AS MATERIALIZED ({{stage_event_logs}}),
song_data AS MATERIALIZED ({{stage_song_files}}),
stored_users AS ({{dim_users}}),
stored_songs AS ({{dim_songs}}),
stored_artists AS ({{dim_artists}}),
stored_songplays AS (SELECT row_number() OVER () AS songplay_id, * FROM ({{fact_songplays}})),
stored_time AS ({{dim_time}})
FROM ({{quality_gate}})
