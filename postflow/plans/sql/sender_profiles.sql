WITH volume AS (
    SELECT sender_username, count(*) AS posts, count(*) FILTER (len(tags) > 0) AS tagged_posts,
        min(send_time) AS first_post_at, max(send_time) AS last_post_at,
        count(DISTINCT send_day) AS active_days, median(gap::DOUBLE) / 1e6 AS median_gap_seconds
    FROM (
        SELECT *, epoch_us(send_time)
            - lag(epoch_us(send_time)) OVER (PARTITION BY sender_username ORDER BY send_time) AS gap
        FROM local_posts WHERE sender_username IS NOT NULL
    )
    GROUP BY ALL
), favourites AS (
    SELECT sender_username, count(*) AS different, first(hashtag ORDER BY uses DESC, hashtag) AS top_hashtag
    FROM (SELECT sender_username, hashtag, count(*) AS uses FROM post_tags GROUP BY ALL)
    GROUP BY ALL
)
SELECT sender_username, posts, tagged_posts, coalesce(different, 0) AS distinct_hashtags, top_hashtag,
    first_post_at, last_post_at, active_days, median_gap_seconds
FROM volume LEFT JOIN favourites USING (sender_username)
