SELECT fetch_id, item_index, reason, post_id,
    CASE WHEN reason = 'missing_field' THEN array_to_string(absent, ',') END AS missing_fields
FROM judged_items WHERE reason IS NOT NULL
UNION ALL
SELECT fetch_id, -1, reason, NULL, NULL FROM judged_pages WHERE reason IS NOT NULL
