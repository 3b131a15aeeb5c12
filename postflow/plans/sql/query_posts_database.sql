SELECT send_day, post_type, count(*) AS posts, count(DISTINCT sender_username) AS senders,
    count(DISTINCT sender_name) AS display_names,
    coalesce(sum(length(content)), 0)::BIGINT AS content_chars, max(send_time) AS last_send_time
FROM local_posts GROUP BY ALL
