WITH daily AS (
    SELECT hashtag, send_day, count(*) AS posts,
        send_day - (row_number() OVER (PARTITION BY hashtag ORDER BY send_day))::INTEGER AS island
    FROM post_tags WHERE send_day IS NOT NULL GROUP BY hashtag, send_day
), by_days AS (
    SELECT hashtag, count(*) AS active_days, first(send_day ORDER BY posts DESC, send_day) AS peak_day,
        max(posts) AS peak_posts, max(run_days) AS longest_run_days
    FROM (SELECT *, count(*) OVER (PARTITION BY hashtag, island) AS run_days FROM daily) GROUP BY ALL
), by_posts AS (
    SELECT hashtag, count(*) AS posts, min(send_time) AS first_used_at, max(send_time) AS last_used_at,
        first(sender_username ORDER BY send_time, post_id) AS first_sender
    FROM post_tags WHERE send_day IS NOT NULL GROUP BY ALL
)
SELECT * FROM by_posts JOIN by_days USING (hashtag)
