SELECT substr(send_time_persian, 1, 4) AS persian_year, substr(send_time_persian, 6, 2) AS persian_month,
    len(hashtags)::INTEGER AS tag_count, count(*) AS messages,
    coalesce(sum(length(content)), 0)::BIGINT AS content_chars,
    max(timezone('Asia/Tehran', sent_at)) AS last_tehran_time
FROM tagged_posts WHERE readable GROUP BY ALL
