-- uses: archived_events
WITH user_days AS (
    SELECT DISTINCT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM archived_events
)
SELECT days.day,
       count(*) FILTER (u.day = days.day) AS daily_users,
       count(*) FILTER (u.first_day = days.day) AS new_users,
       count(DISTINCT user_id) AS weekly_users
FROM (SELECT DISTINCT day FROM user_days) days
JOIN user_days u ON u.day BETWEEN days.day - 6 AND days.day
GROUP BY days.day
