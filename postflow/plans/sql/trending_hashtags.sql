WITH daily AS (SELECT send_day, hashtag, count(*) AS posts FROM post_tags GROUP BY ALL)
SELECT *, posts / (nullif(prior_posts, 0) / 7) AS trend_ratio
FROM (
    SELECT d.send_day, d.hashtag, d.posts, coalesce(sum(p.posts), 0)::BIGINT AS prior_posts
    FROM daily d LEFT JOIN daily p ON p.hashtag = d.hashtag AND d.send_day - p.send_day BETWEEN 1 AND 7
    GROUP BY ALL
)
WHERE posts > 2 AND 7 * posts >= 3 * prior_posts AND send_day >= (SELECT min(send_day) + 7 FROM local_posts)
