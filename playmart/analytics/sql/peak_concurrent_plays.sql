-- Each day's busiest second, found by listing every second of every play.
WITH occupied AS (
    SELECT epoch_ms(1000 * (floor(ts / 1000)::BIGINT + unnest(range(ceil(length)::BIGINT)))) AS tick
    FROM (SELECT DISTINCT * FROM events_data)
    WHERE page = 'NextSong' AND ts IS NOT NULL AND length BETWEEN 1 AND 86400
)
SELECT
    tick::DATE AS play_date, max(playing) AS peak_plays,
    first(tick ORDER BY playing DESC, tick) AS peak_time, sum(playing)::BIGINT AS play_seconds
FROM (SELECT tick, count(*) AS playing FROM occupied GROUP BY tick)
GROUP BY play_date
