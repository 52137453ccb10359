-- Recordings with more than one pair of ids, and their plays.
SELECT *, (
    SELECT count(*) FROM events_data
    WHERE page = 'NextSong' AND song = title AND artist = artist_name AND length = duration
) AS play_count
FROM (
    SELECT
        title, artist_name, duration, count(DISTINCT (song_id, artist_id)) AS id_pairs,
        list_sort(list_distinct(list(song_id))) AS song_ids
    FROM song_data
    WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
    GROUP BY title, artist_name, duration
)
WHERE id_pairs > 1
