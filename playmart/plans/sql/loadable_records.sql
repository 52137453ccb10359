-- The raw records that load, each with a map from column name to text.
SELECT source, map(list(column_name), list(text)) AS v
FROM ({{raw_values}})
GROUP BY source, file_path, line_no
HAVING bool_and(is_object AND NOT is_bad)
