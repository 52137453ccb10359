-- The top-level keys and value types of the raw records. A repeated key's last value counts.
WITH members AS (
    SELECT source, file_path, member.key AS json_key, arg_max(member.type, member.id) AS kind
    FROM ({{raw_records}}), json_each(object) AS member
    GROUP BY source, file_path, line_no, member.key
)
SELECT
    source, json_key,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS record_count, count(DISTINCT file_path) AS file_count, min(file_path) AS first_file
FROM members
GROUP BY ALL
