SELECT post_type, count(*) AS type_count
FROM tagged_posts WHERE starts_with(send_time_persian, '1400')
GROUP BY ALL
