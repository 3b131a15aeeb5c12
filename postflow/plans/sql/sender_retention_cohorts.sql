WITH weeks AS (
    SELECT DISTINCT sender_username, date_trunc('week', send_day + 2)::DATE - 2 AS week
    FROM local_posts WHERE sender_username IS NOT NULL AND send_day IS NOT NULL
), members AS (
    SELECT sender_username, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY sender_username
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_size,
    count(*) AS active_senders, count(*) / cohort_size AS retention
FROM weeks JOIN members USING (sender_username)
GROUP BY 1, 2, 3
