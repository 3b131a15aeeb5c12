-- Each use of a tag in a tagged message, once for each of its two sliding windows.
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, unnest(hashtags) AS hashtag, log_place
FROM (
    SELECT unnest([half_hour, half_hour - INTERVAL 30 MINUTE]) AS window_start, hashtags, log_place
    FROM (
        SELECT *, time_bucket(INTERVAL 30 MINUTE, timezone('Asia/Tehran', sent_at)) AS half_hour
        FROM tagged_posts WHERE sent_at IS NOT NULL
    )
)
