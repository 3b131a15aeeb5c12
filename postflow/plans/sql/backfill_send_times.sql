SELECT post_id, send_time_persian, timezone('Asia/Tehran', clock) AS send_time
FROM (
    SELECT post_id, send_time_persian, tehran_day + try_cast(right(send_time_persian, 5) AS TIME) AS clock
    FROM stored_posts JOIN persian_days ON persian_date = left(send_time_persian, 10)
    WHERE send_time IS NULL AND regexp_full_match(send_time_persian, '.{10} ([01]\d|2[0-3]):[0-5]\d')
)
WHERE timezone('Asia/Tehran', timezone('Asia/Tehran', clock)) = clock
