-- The song files that load, as typed catalogue records.
SELECT
    try_cast(v['num_songs'] AS INTEGER) AS num_songs,
    v['artist_id'] AS artist_id,
    try_cast(v['artist_latitude'] AS DOUBLE) AS artist_latitude,
    try_cast(v['artist_longitude'] AS DOUBLE) AS artist_longitude,
    v['artist_location'] AS artist_location,
    v['artist_name'] AS artist_name,
    v['song_id'] AS song_id,
    v['title'] AS title,
    try_cast(v['duration'] AS DOUBLE) AS duration,
    try_cast(v['year'] AS SMALLINT) AS year
FROM ({{loadable_records}})
WHERE source = 'songs'
