-- Plays and listeners by the app and the device in the user agent.
WITH agents AS (
    SELECT
        *, replace(user_agent, '"', '') AS agent,
        if(contains(agent, '('), agent[strpos(agent, '(') + 1:], '') AS bracketed
    FROM stored_songplays
)
SELECT
    coalesce(nullif(trim(split_part(agent, '/', 1), ' '), ''), 'unknown') AS app,
    coalesce(nullif(trim(split_part(split_part(bracketed, ';', 1), ')', 1), ' '), ''), 'unknown')
        AS device,
    count(*) AS play_count,
    count(DISTINCT user_id) AS listeners,
    count(*) FILTER (level = 'paid') / count(*) AS paid_share
FROM agents
GROUP BY ALL
