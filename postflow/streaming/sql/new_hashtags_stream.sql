SELECT hashtag, logged_at AS first_logged_at, post_id, sender_username
FROM (SELECT unnest(hashtags) AS hashtag, * FROM tagged_posts)
WHERE hashtag <> '' AND hashtag NOT IN (SELECT hashtag FROM post_tags)
QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY log_place) = 1
