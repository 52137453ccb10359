-- Every raw record that isn't blank, with its JSON if it is exactly one object.
SELECT
    source, file_path, line_no,
    CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS object
FROM (
    SELECT 'logs' AS source, file_path, line_no, body FROM log_lines
    UNION ALL
    SELECT 'songs', file_path, 1, body FROM song_files
)
WHERE regexp_matches(body, '\S')
