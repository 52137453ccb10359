-- Per day: the stored plays, and the staged fact rows that come after all of them.
SELECT
    start_time::DATE AS play_date,
    count(*) FILTER (NOT added) AS stored_rows,
    count(*) FILTER (added) AS added_rows,
    count(song_id) FILTER (added) AS added_matched,
    count(DISTINCT user_id) FILTER (added) AS added_listeners
FROM (
    SELECT *, false AS added FROM stored_songplays
    UNION ALL BY NAME
    SELECT *, true AS added FROM ({{fact_songplays}})
    WHERE coalesce(start_time > (SELECT max(start_time) FROM stored_songplays), true)
)
GROUP BY play_date
