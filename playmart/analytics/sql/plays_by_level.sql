-- Plays per level. The percentage is worked out in whole tenths, with halves going to even.
WITH shares AS (
    SELECT
        level, count(*) AS play_count, (sum(count(*)) OVER ())::BIGINT AS total,
        regexp_extract_all(level, '\pL+|\PL+') AS words
    FROM stored_songplays
    GROUP BY level
),
cut AS (
    SELECT *, 1000 * play_count // total AS tenths, 1000 * play_count % total AS rest FROM shares
)
SELECT
    level,
    array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN words], '') AS level_label,
    play_count,
    ((tenths + (2 * rest + tenths % 2 > total)::INTEGER) * 0.1)::DECIMAL(4, 1) AS pct
FROM cut
