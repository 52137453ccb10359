-- The runs among the action numbers that each session should have but doesn't.
WITH missing AS (
    SELECT sessionid, unnest(range(max(iteminsession))) AS number
    FROM events_data WHERE sessionid IS NOT NULL GROUP BY sessionid
    EXCEPT
    SELECT sessionid, iteminsession FROM events_data
),
runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY sessionid ORDER BY number) AS run
    FROM missing
)
SELECT
    sessionid AS session_id, min(number)::INTEGER AS first_missing,
    max(number)::INTEGER AS last_missing, count(*)::INTEGER AS missing_count
FROM runs
GROUP BY sessionid, run
