WITH whole AS (
    SELECT post_id, content, send_time, send_time_persian, sender_name, sender_username, post_type, hashtags,
        file_name IN (
            SELECT file_name FROM archive_files JOIN archive_manifest USING (file_name)
            WHERE size_bytes = strlen(body)
        ) AS is_sound
    FROM archive_records WHERE post_id IS NOT NULL AND is_closed
)
SELECT * EXCLUDE (is_sound) FROM whole WHERE NOT is_sound
EXCEPT
SELECT * EXCLUDE (is_sound) FROM whole WHERE is_sound
