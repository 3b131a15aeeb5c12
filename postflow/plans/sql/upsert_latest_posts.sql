WITH latest AS (
    SELECT post_id, content, sent_at AS send_time, send_time_persian, sender_name, sender_username,
        post_type, nullif(joined_tags, '') AS hashtags
    FROM usable_posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY log_place DESC) = 1
), changed AS (
    SELECT * FROM latest EXCEPT SELECT * FROM stored_posts
)
SELECT *, CASE WHEN post_id IN (SELECT post_id FROM stored_posts) THEN 'updated' ELSE 'inserted' END
    AS merge_action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored_posts WHERE post_id NOT IN (SELECT post_id FROM changed)
