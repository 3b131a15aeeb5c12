SELECT post_id, content, sent_at AS send_time, sender_username, hashtags, count(*) OVER post AS copies,
    min(logged_at) OVER post AS first_logged_at, max(logged_at) OVER post AS last_logged_at
FROM tagged_posts WHERE post_id <> ''
WINDOW post AS (PARTITION BY post_id)
QUALIFY log_place = min(log_place) OVER post
