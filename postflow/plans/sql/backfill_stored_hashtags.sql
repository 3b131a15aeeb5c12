SELECT post_id, hashtags AS old_hashtags,
    nullif(array_to_string(regexp_extract_all(content, '#([\p{L}\p{N}_]+)', 1), ','), '') AS new_hashtags
FROM stored_posts
WHERE content IS NOT NULL AND nullif(hashtags, '') IS DISTINCT FROM new_hashtags
