-- Every item of a good page, with the reason if it is refused.
SELECT *,
    CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN post_id IS NULL THEN 'bad_id'
        WHEN json_type(item, '$.content') IS DISTINCT FROM 'VARCHAR' OR (item ->> 'content') = ''
            THEN 'no_content'
        WHEN len(absent) > 0 THEN 'missing_field' END AS reason
FROM (
    SELECT *,
        CASE WHEN json_type(item, '$.id') = 'VARCHAR' THEN item ->> 'id' END AS post_id,
        list_filter(['sendTime', 'sendTimePersian', 'senderName', 'senderUsername', 'type'],
            lambda name: NOT list_contains(json_keys(item), name)) AS absent
    FROM (
        SELECT fetch_id, fetched_at, unnest(items) AS item,
            (generate_subscripts(items, 1) - 1)::INTEGER AS item_index
        FROM judged_pages WHERE reason IS NULL
    )
)
