-- The stored posts with their Tehran clock and date, and their distinct tags.
SELECT *, timezone('Asia/Tehran', send_time) AS tehran_time,
    timezone('Asia/Tehran', send_time)::DATE AS send_day,
    list_distinct(list_filter(string_split(coalesce(hashtags, ''), ','), lambda tag: tag <> '')) AS tags
FROM stored_posts
