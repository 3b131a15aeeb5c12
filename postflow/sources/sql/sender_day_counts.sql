-- The tagged messages of Persian year 1400 per month, day and sender.
SELECT substr(send_time_persian, 6, 2) AS persian_month, substr(send_time_persian, 9, 2) AS persian_day,
    sender_username, count(*) AS activity_count
FROM tagged_posts WHERE substr(send_time_persian, 1, 4) = '1400'
GROUP BY ALL
