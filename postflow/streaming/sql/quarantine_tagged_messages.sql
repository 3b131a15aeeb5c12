SELECT log_partition, log_offset,
    CASE WHEN msg_value IS NULL THEN 'no_value'
        WHEN NOT readable THEN 'corrupt'
        WHEN coalesce(post_id, '') = '' THEN 'no_id'
        WHEN sent_at IS NULL THEN 'bad_time'
        WHEN hashtags IS NULL OR list_count(hashtags) < len(hashtags) THEN 'bad_tags'
        WHEN msg_key IS DISTINCT FROM encode(post_id) THEN 'key_mismatch' END AS reason,
    nullif(post_id, '') AS post_id, octet_length(msg_value) AS value_bytes
FROM tagged_posts
WHERE reason IS NOT NULL
