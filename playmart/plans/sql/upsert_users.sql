-- The stored users, one row each, overwritten or joined by the staged ones.
WITH target AS (SELECT DISTINCT ON (user_id) * FROM stored_users ORDER BY ALL),
incoming AS ({{dim_users}})
SELECT *, if(user_id IN (SELECT user_id FROM target), 'updated', 'inserted') AS change
FROM (FROM incoming EXCEPT FROM target)
UNION ALL SELECT *, 'unchanged' FROM (FROM incoming INTERSECT FROM target)
UNION ALL SELECT *, 'kept' FROM target ANTI JOIN incoming USING (user_id)
