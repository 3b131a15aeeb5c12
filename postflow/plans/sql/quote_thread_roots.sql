WITH RECURSIVE posts AS (
    SELECT post_id, CASE WHEN json_type(payload, '$.parentId') = 'VARCHAR' THEN payload ->> 'parentId' END AS parent_id
    FROM raw_posts WHERE payload_type = 'OBJECT' AND post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY log_place) = 1
), threads AS (
    SELECT post_id, post_id AS root_id, 0::BIGINT AS depth
    FROM posts WHERE parent_id IS NULL OR parent_id NOT IN (SELECT post_id FROM posts)
    UNION ALL
    SELECT posts.post_id, root_id, depth + 1 FROM posts JOIN threads ON parent_id = threads.post_id
)
SELECT post_id, parent_id, root_id, depth, thread_size
FROM posts LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS thread_size FROM threads) USING (post_id)
