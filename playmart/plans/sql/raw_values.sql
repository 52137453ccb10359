-- Each raw record's text for every staging column, and whether that fails to convert.
WITH paths AS (
    SELECT 'logs' AS source, column_name, json_path FROM log_paths
    UNION ALL
    SELECT 'songs', column_name, '$.' || column_name
    FROM unnest([
        'num_songs', 'artist_id', 'artist_latitude', 'artist_longitude', 'artist_location',
        'artist_name', 'song_id', 'title', 'duration', 'year'
    ]) AS names (column_name)
),
texts AS (
    SELECT
        source, file_path, line_no, column_name, object IS NOT NULL AS is_object,
        json_extract_string(object, '/' || regexp_extract(json_path, '\w+')) AS text
    FROM ({{raw_records}}) JOIN paths USING (source)
)
SELECT *, coalesce(trim(text, ' ') <> '', false) AND NOT CASE
    WHEN column_name IN ('iteminsession', 'status', 'year')
        THEN regexp_full_match(text, ' *[+-]?\d+ *') AND try_cast(text AS SMALLINT) IS NOT NULL
    WHEN column_name = 'num_songs'
        THEN regexp_full_match(text, ' *[+-]?\d+ *') AND try_cast(text AS INTEGER) IS NOT NULL
    WHEN column_name IN ('sessionid', 'ts', 'userid')
        THEN regexp_full_match(text, ' *[+-]?\d+ *') AND try_cast(text AS BIGINT) IS NOT NULL
    WHEN column_name IN (
        'length', 'registration', 'artist_latitude', 'artist_longitude', 'duration'
    ) THEN coalesce(isfinite(try_cast(text AS DOUBLE)), false)
    ELSE true
END AS is_bad
FROM texts
