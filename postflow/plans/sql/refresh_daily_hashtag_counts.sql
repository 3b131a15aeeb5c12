WITH added AS (
    SELECT * FROM usable_posts WHERE post_id NOT IN (SELECT post_id FROM stored_posts)
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY log_place) = 1
)
SELECT send_day, hashtag, count(*) AS posts, count(*) FILTER (is_added) AS added_posts
FROM (
    SELECT send_day, hashtag, false AS is_added FROM post_tags
    UNION ALL
    SELECT timezone('Asia/Tehran', sent_at)::DATE, unnest(list_distinct(hashtags)), true FROM added
)
WHERE send_day IS NOT NULL AND hashtag <> ''
GROUP BY ALL
