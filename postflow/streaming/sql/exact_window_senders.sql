-- The exact figures that the live estimate of senders per window approximates.
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS messages,
    count(DISTINCT sender_username) AS senders
FROM (
    SELECT sender_username, time_bucket(INTERVAL 30 MINUTE, timezone('Asia/Tehran', sent_at))
        - unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE]) AS window_start
    FROM tagged_posts WHERE sent_at IS NOT NULL AND sender_username IS NOT NULL
)
GROUP BY ALL
