-- The staged fact rows whose time, user and session no stored row has, without their new ids.
SELECT *, coalesce(start_time <= (SELECT max(start_time) FROM stored_songplays), false) AS is_late
FROM ({{fact_songplays}}) AS staged
ANTI JOIN stored_songplays AS kept
    ON kept.start_time = staged.start_time AND kept.user_id = staged.user_id
    AND kept.session_id IS NOT DISTINCT FROM staged.session_id
