WITH hours AS (
    SELECT hour_start, hashtag, count(DISTINCT post_id) AS posts
    FROM (
        SELECT date_trunc('hour', timezone('Asia/Tehran', sent_at)) AS hour_start,
            unnest(hashtags) AS hashtag, post_id
        FROM timely_posts
    )
    WHERE hashtag <> '' GROUP BY ALL
)
SELECT h.hour_start, h.hashtag, h.posts, coalesce(p.posts, 0) AS previous_posts
FROM hours h LEFT JOIN hours p ON p.hashtag = h.hashtag AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
WHERE h.posts > 2 AND h.posts >= 3 * coalesce(p.posts, 0)
