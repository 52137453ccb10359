-- Each artist's record whose name sorts first, if it fits the artist table.
SELECT * EXCLUDE (problem, place) FROM ({{offered_artists}}) WHERE problem IS NULL AND place = 1
