SELECT window_start, window_end, hashtag, count(DISTINCT post_id) AS posts
FROM window_uses JOIN timely_posts USING (log_place)
WHERE hashtag <> ''
GROUP BY ALL HAVING posts > 2
