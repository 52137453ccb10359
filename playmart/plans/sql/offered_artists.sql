-- Every catalogue record as an artist row, with its place among that artist's and any problem.
SELECT
    artist_id,
    artist_name AS name,
    artist_location AS location,
    try_cast(artist_latitude::VARCHAR AS DECIMAL(9, 6)) AS latitude,
    try_cast(artist_longitude::VARCHAR AS DECIMAL(9, 6)) AS longitude,
    CASE
        WHEN artist_id IS NULL THEN 'missing_value artist_id'
        WHEN length(artist_name) > 255 THEN 'too_long name'
        WHEN artist_latitude IS NOT NULL AND latitude IS NULL THEN 'bad_value latitude'
        WHEN artist_longitude IS NOT NULL AND longitude IS NULL THEN 'bad_value longitude'
    END AS problem,
    row_number() OVER (
        PARTITION BY artist_id
        ORDER BY artist_name, artist_location, artist_latitude, artist_longitude
    ) AS place
FROM song_data
