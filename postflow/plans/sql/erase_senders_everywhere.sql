WITH objects AS (
    SELECT 'feed_pages' AS stage, unnest(json_extract(try_cast(body AS JSON), '$.items[*]')) AS doc, NULL AS msg_key FROM feed_pages
    UNION ALL SELECT 'raw_messages', try_cast(try(decode(msg_value)) AS JSON), try(decode(msg_key)) FROM raw_messages
    UNION ALL SELECT 'tagged_messages', try_cast(try(decode(msg_value)) AS JSON), try(decode(msg_key)) FROM tagged_messages
), units AS (
    SELECT *, coalesce(list_contains(names, (
        SELECT sender_username FROM stored_posts WHERE sender_username IS NOT NULL
        GROUP BY sender_username ORDER BY count(*) DESC, sender_username LIMIT 1
    )), false) AS is_named
    FROM (
        SELECT stage, [doc ->> 'senderUsername', doc ->> '$."raw-data".senderUsername'] AS names,
            doc ->> 'id' AS post_id, msg_key FROM objects
        UNION ALL SELECT 'archive_files', [sender_username], post_id, NULL FROM archive_records
        UNION ALL SELECT 'stored_posts', [sender_username], post_id, NULL FROM stored_posts
    )
), ids AS (
    SELECT post_id FROM units WHERE is_named AND post_id <> ''
), judged AS (
    SELECT *, NOT is_named AND (post_id IN (SELECT * FROM ids) OR msg_key IN (SELECT * FROM ids)) AS has_id FROM units
)
SELECT stage, count(is_named) AS units_before, count(*) FILTER (is_named) AS erased_by_name,
    count(*) FILTER (has_id) AS erased_by_id, units_before - erased_by_name - erased_by_id AS units_after
FROM unnest(['feed_pages', 'raw_messages', 'tagged_messages', 'archive_files', 'stored_posts']) stages(stage)
LEFT JOIN judged USING (stage) GROUP BY stage
