-- The stored artists, and every catalogue record that fits their table.
FROM stored_artists
UNION ALL
SELECT * EXCLUDE (problem, place) FROM ({{offered_artists}}) WHERE problem IS NULL
