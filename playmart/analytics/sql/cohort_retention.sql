-- Each starting month's listeners in every month since.
WITH visits AS (
    SELECT DISTINCT
        user_id, date_trunc('month', start_time)::DATE AS month,
        date_trunc('month', min(start_time) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM stored_songplays
),
cohorts AS (
    SELECT
        cohort_month, count(DISTINCT user_id) AS cohort_size,
        date_diff('month', cohort_month, (SELECT max(month) FROM visits)) AS age
    FROM visits
    GROUP BY cohort_month
)
SELECT
    cohort_month, months_since::INTEGER AS months_since, cohort_size,
    count(user_id) AS active_users, count(user_id) / cohort_size AS retention
FROM (SELECT *, unnest(range(age + 1)) AS months_since FROM cohorts)
LEFT JOIN (SELECT *, date_diff('month', cohort_month, month) AS months_since FROM visits)
    USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
