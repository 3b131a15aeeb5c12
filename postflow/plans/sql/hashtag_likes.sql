WITH latest AS (
    SELECT hashtags,
        CASE WHEN regexp_full_match(payload ->> 'likeCount', '[0-9]{1,9}')
            THEN try_cast(payload ->> 'likeCount' AS BIGINT) END AS likes
    FROM raw_posts WHERE payload_type = 'OBJECT' AND post_id IS NOT NULL AND content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY log_place DESC) = 1
)
SELECT hashtag, count(*) AS posts, count(likes) AS rated_posts,
    coalesce(sum(likes), 0)::BIGINT AS total_likes, max(likes) AS max_likes
FROM (SELECT unnest(list_distinct(hashtags)) AS hashtag, likes FROM latest)
GROUP BY ALL
