SELECT sender_username, post_id, sent_at AS send_time,
    count(*) OVER (PARTITION BY sender_username ORDER BY epoch(sent_at)
        RANGE BETWEEN 599 PRECEDING AND CURRENT ROW) AS recent_posts
FROM (SELECT DISTINCT sender_username, post_id, sent_at FROM timely_posts)
WHERE sender_username IS NOT NULL
QUALIFY recent_posts > 5
