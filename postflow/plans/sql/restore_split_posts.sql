WITH broken AS (
    SELECT *, regexp_full_match(post_id, '[0-9]+') AS is_post
    FROM stored_posts WHERE content IS NULL OR send_time IS NULL
), restored AS (
    SELECT post_id, content, sent_at AS send_time, send_time_persian, sender_name, sender_username,
        post_type, hashtags, 'restored' AS repair_action
    FROM archive_records
    WHERE content IS NOT NULL AND sent_at IS NOT NULL
        AND file_name IN (SELECT file_name FROM archive_manifest)
        AND post_id IN (SELECT post_id FROM broken WHERE is_post)
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY written_at, file_name, record_no) = 1
)
SELECT * FROM restored
UNION ALL
SELECT * EXCLUDE (is_post), if(is_post, 'unresolved', 'removed') FROM broken ANTI JOIN restored USING (post_id)
