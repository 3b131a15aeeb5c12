WITH active AS (
    SELECT DISTINCT sender_username, send_day, min(send_day) OVER (PARTITION BY sender_username) AS first_day
    FROM local_posts WHERE sender_username IS NOT NULL AND send_day IS NOT NULL
)
SELECT d.send_day,
    count(DISTINCT sender_username) FILTER (first_day = d.send_day) AS new_senders,
    count(DISTINCT sender_username) FILTER (a.send_day = d.send_day) AS senders_1d,
    count(DISTINCT sender_username) FILTER (a.send_day > d.send_day - 7) AS senders_7d,
    count(DISTINCT sender_username) AS senders_30d
FROM (SELECT DISTINCT send_day FROM active) d JOIN active a ON a.send_day BETWEEN d.send_day - 29 AND d.send_day
GROUP BY d.send_day
