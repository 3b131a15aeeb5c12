SELECT stored_posts.*,
    CASE WHEN json_type(payload, '$.parentId') = 'VARCHAR' THEN payload ->> 'parentId' END AS parent_id,
    CASE WHEN regexp_full_match(payload ->> 'likeCount', '[0-9]{1,9}')
        THEN try_cast(payload ->> 'likeCount' AS BIGINT) END AS like_count,
    CASE WHEN json_type(payload, '$.client.kind') = 'VARCHAR' THEN payload ->> '$.client.kind' END AS client_kind,
    CASE WHEN json_type(payload, '$.verified') = 'BOOLEAN' THEN (payload ->> 'verified') = 'true' END AS is_verified,
    CASE WHEN json_type(payload, '$.files') = 'ARRAY' THEN json_array_length(payload, '$.files')::INTEGER END AS file_count,
    logged_at AS payload_at
FROM stored_posts LEFT JOIN (
    SELECT post_id, payload, logged_at FROM raw_posts WHERE payload_type = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY log_place DESC) = 1
) USING (post_id)
