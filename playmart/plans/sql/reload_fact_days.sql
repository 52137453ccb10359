-- Per day: the plays before and after two weeks are replaced from staging.
WITH both_sides AS (
    SELECT *, start_time::DATE BETWEEN '2024-10-21' AND '2024-11-03' AS reloaded
    FROM (
        SELECT *, false AS staged FROM stored_songplays
        UNION ALL BY NAME
        SELECT *, true AS staged FROM ({{fact_songplays}})
    )
)
SELECT
    start_time::DATE AS play_date,
    count(*) FILTER (NOT staged) AS rows_before,
    count(*) FILTER (staged = reloaded) AS rows_after,
    count(song_id) FILTER (staged = reloaded) AS matched_after,
    count(DISTINCT user_id) FILTER (staged = reloaded) AS listeners_after
FROM both_sides
WHERE reloaded OR NOT staged
GROUP BY play_date
