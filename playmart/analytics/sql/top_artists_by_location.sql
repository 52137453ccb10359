-- The five artists with the most listeners in each location, and their lift there.
WITH heard AS (
    SELECT
        location, artist_id, user_id,
        count(DISTINCT user_id) OVER (PARTITION BY location) AS location_users,
        count(DISTINCT user_id) OVER (PARTITION BY artist_id) / count(DISTINCT user_id) OVER ()
            AS overall_share
    FROM stored_songplays
    WHERE artist_id IS NOT NULL AND location <> ''
)
SELECT
    location,
    (row_number() OVER (
        PARTITION BY location ORDER BY count(DISTINCT user_id) DESC, artist_id
    ))::INTEGER AS local_rank,
    artist_id,
    count(DISTINCT user_id) AS listeners,
    listeners / location_users / overall_share AS lift
FROM heard
GROUP BY location, artist_id, location_users, overall_share
QUALIFY local_rank <= 5
