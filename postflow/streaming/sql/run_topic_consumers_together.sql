SELECT 'archive' AS output_name, count(*) AS row_count, count(*) AS total
FROM tagged_posts WHERE readable
UNION ALL
SELECT 'hashtag_windows', count(*), coalesce(sum(use_count), 0)::BIGINT FROM window_counts
UNION ALL
SELECT 'user_activity', count(*), coalesce(sum(activity_count), 0)::BIGINT FROM sender_day_counts
UNION ALL
SELECT 'post_types', count(DISTINCT [post_type]), count(*)
FROM tagged_posts WHERE starts_with(send_time_persian, '1400')
