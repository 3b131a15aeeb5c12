SELECT post_id, send_time_persian AS given_clock,
    persian_date || strftime(tehran_time, ' %H:%M') AS expected_clock,
    CASE WHEN send_time_persian IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(send_time_persian, '\d{4}/\d\d/\d\d \d\d:\d\d') THEN 'malformed'
        WHEN left(send_time_persian, 10) <> persian_date THEN 'wrong_date' ELSE 'wrong_time' END AS problem
FROM local_posts JOIN persian_days ON tehran_day = send_day
WHERE send_time_persian IS DISTINCT FROM expected_clock
