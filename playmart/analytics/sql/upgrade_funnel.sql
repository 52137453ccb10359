-- Per week of the first free play, the users who reach each later step in turn.
WITH steps AS (
    SELECT
        userid,
        min(ts) FILTER (page = 'NextSong' AND level = 'free') AS began,
        list(ts) FILTER (page = 'Plans') AS views,
        list(ts) FILTER (page = 'UpgradeDone') AS upgrades,
        max(ts) FILTER (page = 'NextSong' AND level = 'paid') AS last_paid
    FROM events_data
    WHERE userid IS NOT NULL
    GROUP BY userid
),
viewers AS (SELECT *, list_min([t FOR t IN views IF t > began]) AS viewed FROM steps),
buyers AS (SELECT *, list_min([t FOR t IN upgrades IF t > viewed]) AS bought FROM viewers)
SELECT
    date_trunc('week', epoch_ms(began))::DATE AS week_start,
    count(*) AS played_free, count(viewed) AS saw_plans, count(bought) AS upgraded,
    count(*) FILTER (last_paid > bought) AS played_paid
FROM buyers
WHERE began IS NOT NULL
GROUP BY week_start
