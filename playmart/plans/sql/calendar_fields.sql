-- A select list: the time dimension's fields of a start_time.
hour(start_time)::SMALLINT AS hour, day(start_time)::SMALLINT AS day,
week(start_time)::SMALLINT AS week, month(start_time)::SMALLINT AS month,
year(start_time)::SMALLINT AS year, dayofweek(start_time)::SMALLINT AS weekday
