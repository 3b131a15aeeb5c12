WITH totals AS (SELECT hashtag, count(*) AS posts FROM post_tags GROUP BY ALL)
SELECT l.hashtag AS hashtag_a, other AS hashtag_b, weight AS pair_posts, a.posts AS posts_a, b.posts AS posts_b,
    weight * (SELECT count(DISTINCT post_id) FROM post_tags) / (a.posts * b.posts) AS lift
FROM tag_links l JOIN totals a ON a.hashtag = l.hashtag JOIN totals b ON b.hashtag = other
WHERE l.hashtag < other
