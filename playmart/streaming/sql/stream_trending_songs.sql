-- The ten songs with the most listeners in each day-long window that starts every six hours.
WITH windowed AS (
    SELECT
        song, artist, userid,
        epoch_ms((floor(ts / 21600000)::BIGINT - unnest(range(4))) * 21600000) AS window_start
    FROM events_data
    WHERE page = 'NextSong' AND COLUMNS(['ts', 'userid', 'song', 'artist']) IS NOT NULL
)
SELECT
    window_start,
    (row_number() OVER (
        PARTITION BY window_start ORDER BY count(DISTINCT userid) DESC, song, artist
    ))::INTEGER AS trend_rank,
    song, artist, count(DISTINCT userid) AS listeners
FROM windowed
GROUP BY window_start, song, artist
QUALIFY trend_rank <= 10
