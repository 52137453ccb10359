-- The ten most played songs of a star schema built from staging, whose tables hide the given ones.
WITH stored_songplays AS ({{fact_songplays}}),
stored_songs AS ({{dim_songs}}),
stored_artists AS ({{dim_artists}})
SELECT * EXCLUDE (song_and_artist) FROM ({{top_songs}})
