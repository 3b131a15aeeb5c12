SELECT window_start::DATE AS window_day, count(*) AS board_lines,
    count(*) FILTER (ids <= 2) AS inflated_lines, sum(copies)::BIGINT AS uses, sum(ids)::BIGINT AS posts
FROM (
    SELECT window_start, hashtag, count(*) AS copies,
        count(DISTINCT post_id) + count(DISTINCT log_place) FILTER (post_id IS NULL) AS ids
    FROM window_uses JOIN tagged_posts USING (log_place)
    WHERE hashtag IS NOT NULL
    GROUP BY ALL HAVING copies > 2
)
GROUP BY ALL
