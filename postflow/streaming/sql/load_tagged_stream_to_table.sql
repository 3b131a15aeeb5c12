SELECT post_id, content, sent_at AS send_time, send_time_persian, sender_name, sender_username,
    post_type, joined_tags AS hashtags
FROM usable_posts
WHERE post_id NOT IN (SELECT post_id FROM stored_posts)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY log_place) = 1
