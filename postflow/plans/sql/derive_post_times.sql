SELECT log_partition, log_offset, decode(msg_key) AS msg_key, post_id, sent_at AS send_time,
    timezone('Asia/Tehran', sent_at) AS tehran_time, substr(send_time_persian, 1, 4) AS persian_year,
    substr(send_time_persian, 6, 2) AS persian_month, substr(send_time_persian, 9, 2) AS persian_day
FROM tagged_posts
