WITH judged AS (
    SELECT *, hashtags IS NULL OR list_count(hashtags) < len(hashtags) AS has_unfit_tags,
        tehran_day + try_cast(right(send_time_persian, 5) AS TIME) AS shown,
        CASE WHEN timezone('Asia/Tehran', timezone('Asia/Tehran', shown)) = shown
            THEN timezone('Asia/Tehran', shown) END AS clock
    FROM tagged_posts
    LEFT JOIN persian_days
        ON persian_date = regexp_extract(send_time_persian, '^(.{10}) ([01]\d|2[0-3]):[0-5]\d$', 1)
), mended AS (
    SELECT log_partition, log_offset, post_id, coalesce(sent_at, clock) AS send_time,
        CASE WHEN has_unfit_tags THEN regexp_extract_all(content, '#([\p{L}\p{N}_]+)', 1)
            ELSE hashtags END AS hashtags
    FROM judged
    WHERE sent_at IS NULL OR has_unfit_tags OR msg_key IS DISTINCT FROM encode(post_id)
)
SELECT * FROM mended WHERE post_id <> '' AND send_time IS NOT NULL AND hashtags IS NOT NULL
