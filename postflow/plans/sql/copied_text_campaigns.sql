WITH texts AS (
    SELECT trim(regexp_replace(content, '[ \t\r\n]+', ' ', 'g'), ' ') AS shared_text, send_time, sender_username
    FROM local_posts
    WHERE content IS NOT NULL AND send_time IS NOT NULL AND sender_username IS NOT NULL AND len(tags) > 0
), gaps AS (
    SELECT *, epoch_us(send_time) - lag(epoch_us(send_time)) OVER (PARTITION BY shared_text ORDER BY send_time) AS gap
    FROM texts
), waves AS (
    SELECT *, count(*) FILTER (gap > 3600000000) OVER (PARTITION BY shared_text ORDER BY send_time) AS wave
    FROM gaps
)
SELECT shared_text, min(send_time) AS started_at, max(send_time) AS ended_at, count(*) AS posts,
    count(DISTINCT sender_username) AS senders
FROM waves GROUP BY shared_text, wave HAVING senders > 2
