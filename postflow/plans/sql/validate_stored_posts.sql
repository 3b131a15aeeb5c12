WITH checks AS (
    SELECT unnest(['null_content', 'null_send_time', 'null_send_time_persian', 'null_sender_name',
        'null_sender_username', 'null_post_type', 'null_hashtags', 'id_not_digits', 'blank_content',
        'bad_clock_form', 'empty_tag', 'tag_not_in_content']) AS check_name, unnest(range(12)) AS check_no
), outcomes AS (
    SELECT post_id, unnest(range(12)) AS check_no, unnest([
        content IS NULL, send_time IS NULL, send_time_persian IS NULL, sender_name IS NULL,
        sender_username IS NULL, post_type IS NULL, hashtags IS NULL,
        NOT regexp_full_match(post_id, '[0-9]+'),
        regexp_full_match(content, '[\x00-\x20]*'),
        NOT regexp_full_match(send_time_persian, '\d{4}/\d\d/\d\d \d\d:\d\d'),
        regexp_matches(hashtags, '^,|,,|,$'),
        len(list_filter(tags, lambda tag: NOT contains(content, '#' || tag))) > 0]) AS fails
    FROM local_posts
)
SELECT check_name, count(*) FILTER (fails) AS failed_rows, count(post_id) AS checked_rows,
    min(post_id) FILTER (fails) AS first_post_id
FROM checks LEFT JOIN outcomes USING (check_no)
GROUP BY ALL
