-- Each user's runs of plays at one level.
WITH levels AS (
    SELECT userid AS user_id, ts, min(level) AS level
    FROM events_data
    WHERE page = 'NextSong' AND userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY userid, ts
),
changes AS (
    FROM levels QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT
    user_id,
    (row_number() OVER in_time)::INTEGER AS version,
    level,
    epoch_ms(ts) AS valid_from,
    epoch_ms(lead(ts) OVER in_time) AS valid_to,
    lead(ts) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY user_id ORDER BY ts)
