SELECT sender_username, arg_max(sender_name, log_place) AS sender_name, count(*) AS messages,
    coalesce(sum(list_count(hashtags)), 0)::BIGINT AS hashtag_uses, max(sent_at) AS last_send_time
FROM tagged_posts WHERE sender_username IS NOT NULL
GROUP BY ALL
