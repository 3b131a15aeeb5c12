SELECT log_partition, log_offset, post_id, content, doc ->> 'sendTime' AS send_time,
    doc ->> 'sendTimePersian' AS send_time_persian, doc ->> 'senderName' AS sender_name,
    doc ->> 'senderUsername' AS sender_username, doc ->> 'type' AS post_type, hashtags
FROM raw_posts
WHERE payload_type IS NOT NULL AND post_id IS NOT NULL AND content IS NOT NULL
