SELECT CASE grouping(persian_year, persian_month, persian_day)
        WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
    persian_year, persian_month, persian_day, count(*) AS posts,
    count(*) FILTER (post_type = 'quote') AS quote_posts, count(DISTINCT sender_username) AS senders
FROM (
    SELECT *, substr(send_time_persian, 1, 4) AS persian_year, substr(send_time_persian, 6, 2) AS persian_month,
        substr(send_time_persian, 9, 2) AS persian_day
    FROM stored_posts WHERE regexp_matches(send_time_persian, '^\d{4}/\d\d/\d\d')
)
GROUP BY ROLLUP (persian_year, persian_month, persian_day)
