-- The raw records that don't load, and why.
SELECT
    source, file_path, line_no,
    if(bool_and(is_object), 'bad_value', 'not_one_object') AS reason,
    min(column_name) FILTER (is_bad) AS bad_column
FROM ({{raw_values}})
GROUP BY source, file_path, line_no
HAVING bool_or(is_bad OR NOT is_object)
