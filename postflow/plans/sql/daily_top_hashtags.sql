WITH days AS (SELECT send_day, count(*) AS day_posts FROM local_posts GROUP BY ALL)
SELECT send_day,
    (row_number() OVER (PARTITION BY send_day ORDER BY count(*) DESC, hashtag))::INTEGER AS day_rank,
    hashtag, count(*) AS posts, count(DISTINCT sender_username) AS senders, count(*) / day_posts AS share
FROM post_tags JOIN days USING (send_day)
GROUP BY send_day, hashtag, day_posts
QUALIFY day_rank <= 10
