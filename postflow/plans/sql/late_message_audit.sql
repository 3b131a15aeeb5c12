SELECT timezone('UTC', logged_at)::DATE AS log_day, count(*) AS messages,
    count(*) FILTER (lateness > 600) AS late_messages,
    count(*) FILTER (lateness > 600 AND copy_no = 1 AND post_id <> '') AS late_first_copies,
    max(lateness)::BIGINT AS max_lateness_seconds
FROM (
    SELECT *, max(epoch(sent_at)) OVER (ORDER BY log_place) - epoch(sent_at) AS lateness,
        row_number() OVER (PARTITION BY post_id ORDER BY log_place) AS copy_no
    FROM tagged_posts WHERE sent_at IS NOT NULL
)
GROUP BY ALL
