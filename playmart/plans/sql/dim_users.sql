-- One row per user, from their latest play.
SELECT * EXCLUDE (last_ts) FROM ({{latest_users}})
