-- The five panels' labels and counts, each in its chart order.
SELECT panel, ordinal::INTEGER AS ordinal, label, play_count
FROM (
    SELECT
        'top_songs', row_number() OVER (ORDER BY play_count DESC, song_title, artist_name),
        song_and_artist, play_count
    FROM ({{top_songs}})
    UNION ALL
    SELECT 'plays_by_hour', row_number() OVER (ORDER BY hour), hour::VARCHAR, play_count
    FROM ({{plays_by_hour}})
    UNION ALL
    SELECT 'plays_by_level', row_number() OVER (ORDER BY level), level, play_count
    FROM ({{plays_by_level}})
    UNION ALL
    SELECT
        'top_users', row_number() OVER (ORDER BY play_count DESC, user_id, full_name, level),
        user_id::VARCHAR, play_count
    FROM ({{top_users}})
    UNION ALL
    SELECT 'plays_by_weekday', row_number() OVER (ORDER BY weekday), day_name, play_count
    FROM ({{plays_by_weekday}})
) AS panels (panel, ordinal, label, play_count)
