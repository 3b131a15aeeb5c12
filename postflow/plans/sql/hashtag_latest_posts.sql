SELECT hashtag,
    (row_number() OVER (PARTITION BY hashtag ORDER BY send_time DESC, post_id DESC))::INTEGER AS line_no,
    post_id, send_time, sender_username, content
FROM post_tags WHERE send_time IS NOT NULL
QUALIFY line_no <= 10
