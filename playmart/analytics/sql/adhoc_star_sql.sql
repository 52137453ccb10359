-- The example of an analyst's SQL, over the stored tables.
WITH songplays AS (FROM stored_songplays), users AS (FROM stored_users),
songs AS (FROM stored_songs), artists AS (FROM stored_artists), "time" AS (FROM stored_time)
FROM ({{weekend_listening}})
