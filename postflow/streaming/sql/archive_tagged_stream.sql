SELECT nullif(regexp_replace(COLUMNS(*), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
FROM (
    SELECT post_id, content, send_time, send_time_persian, sender_name, sender_username, post_type,
        joined_tags AS hashtags
    FROM tagged_posts WHERE readable
)
