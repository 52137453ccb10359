-- Each fact row of a fresh build, with values from its four dimensions.
SELECT p.*, u.level AS current_level, s.title, a.name AS artist_name, t.week, t.weekday
FROM ({{fact_songplays}}) AS p
LEFT JOIN ({{dim_users}}) AS u ON u.user_id = p.user_id
LEFT JOIN ({{dim_songs}}) AS s ON s.song_id = p.song_id
LEFT JOIN ({{dim_artists}}) AS a ON a.artist_id = p.artist_id
LEFT JOIN ({{dim_time}}) AS t ON t.start_time = p.start_time
