-- Songs, played songs and plays per decade of release.
WITH per_song AS (
    SELECT
        (max(year) FILTER (year BETWEEN 1900 AND 2030) // 10 * 10)::INTEGER AS decade,
        (SELECT count(*) FROM stored_songplays AS p WHERE p.song_id = s.song_id) AS plays
    FROM stored_songs AS s
    GROUP BY song_id
)
SELECT
    decade, count(*) AS song_count, count(*) FILTER (plays > 0) AS played_songs,
    sum(plays)::BIGINT AS play_count, max(plays) / nullif(play_count, 0) AS top_song_share
FROM per_song
GROUP BY decade
