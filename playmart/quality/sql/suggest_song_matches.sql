-- The closest song within two edits and two seconds of each unmatched recording.
-- DuckDB counts edits in bytes, so each pair's characters are first mapped to single bytes.
WITH pairs AS (
    SELECT
        *, lower(trim(title, ' ')) AS loose_title,
        list_distinct(string_split(loose_song || loose_title, '')) AS alphabet
    FROM ({{unmatched_recordings}})
    JOIN song_data ON lower(trim(artist_name, ' ')) = loose_artist
    WHERE song_id IS NOT NULL AND isfinite(duration) AND abs(duration - length) <= 2
),
measured AS (
    SELECT
        *, array_to_string(alphabet, '') AS wide,
        array_to_string([chr(n::INTEGER + 1) FOR n IN range(len(alphabet))], '') AS narrow,
        levenshtein(translate(loose_song, wide, narrow), translate(loose_title, wide, narrow))
            AS edits
    FROM pairs
)
SELECT DISTINCT ON (song, artist, length)
    song, artist, length, song_id, edits::INTEGER AS edits, play_count
FROM measured
WHERE edits <= 2
ORDER BY edits, abs(duration - length), song_id
