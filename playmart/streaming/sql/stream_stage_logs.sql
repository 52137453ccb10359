-- What becomes of each log file's lines.
WITH judged AS (
    SELECT
        file_path, line_no, bool_and(is_object AND NOT is_bad) AS loads,
        max(text) FILTER (column_name = 'page') AS page,
        try_cast(max(text) FILTER (column_name = 'ts') AS BIGINT) AS ts
    FROM ({{raw_values}})
    WHERE source = 'logs'
    GROUP BY file_path, line_no
)
SELECT
    file_path,
    count(*) FILTER (loads) AS loaded,
    count(*) FILTER (loads AND page = 'NextSong') AS plays,
    count(*) FILTER (NOT loads) AS rejected,
    count(*) FILTER (loads IS NULL) AS skipped,
    max(ts) FILTER (loads) AS max_ts
FROM log_lines LEFT JOIN judged USING (file_path, line_no)
GROUP BY file_path
