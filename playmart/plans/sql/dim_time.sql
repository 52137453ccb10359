-- The calendar fields of every second with a valid play.
SELECT start_time, {{calendar_fields}} FROM ({{valid_plays}}) GROUP BY start_time
