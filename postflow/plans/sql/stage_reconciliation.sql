WITH seen AS (
    SELECT item ->> 'id' AS post_id, 'feed' AS stage FROM judged_items
    UNION ALL SELECT doc ->> 'id', 'raw' FROM raw_posts
    UNION ALL SELECT post_id, 'tagged' FROM tagged_posts
    UNION ALL SELECT post_id, 'archive' FROM archive_records WHERE ends_with(file_name, '.csv')
    UNION ALL SELECT post_id, 'stored' FROM stored_posts
)
SELECT 'feed' IN stages AS in_feed, 'raw' IN stages AS in_raw, 'tagged' IN stages AS in_tagged,
    'archive' IN stages AS in_archive, 'stored' IN stages AS in_stored, count(*) AS posts,
    sum(len(stages))::BIGINT AS occurrences, min(post_id) AS first_post_id
FROM (SELECT post_id, list(stage) AS stages FROM seen WHERE post_id <> '' GROUP BY ALL)
GROUP BY ALL
