-- Log lines by the day of their file and the days since their event.
WITH lines AS (
    SELECT
        try_cast(regexp_extract(string_split(file_path, '/')[-1], '^\d{4}-\d\d-\d\d') AS DATE)
            AS delivery_date,
        try_cast(regexp_extract(object ->> '/ts', '^\d{1,14}$') AS BIGINT) AS ts
    FROM ({{raw_records}})
    WHERE source = 'logs'
),
counted AS (
    SELECT
        delivery_date, (delivery_date - epoch_ms(ts)::DATE)::INTEGER AS days_late,
        count(*) AS event_count
    FROM lines
    WHERE delivery_date IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(event_count) OVER (PARTITION BY delivery_date ORDER BY days_late)
        / sum(event_count) OVER (PARTITION BY delivery_date) AS cumulative_share
FROM counted
