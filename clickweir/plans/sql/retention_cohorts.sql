-- uses: archived_events
WITH cohorts AS (
    SELECT user_id, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM archived_events
    GROUP BY user_id
)
SELECT cohort_day, (day - cohort_day)::INTEGER AS days_since, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM archived_events JOIN cohorts USING (user_id)
GROUP BY cohort_day, days_since, cohort_size
