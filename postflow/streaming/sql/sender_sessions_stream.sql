WITH gaps AS (
    SELECT *, epoch(sent_at) - epoch(lag(sent_at) OVER (PARTITION BY sender_username ORDER BY sent_at)) AS gap
    FROM (SELECT DISTINCT sender_username, post_id, sent_at FROM timely_posts)
    WHERE sender_username IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY sender_username ORDER BY sent_at) AS session_no
    FROM gaps
)
SELECT sender_username, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS posts
FROM numbered GROUP BY sender_username, session_no
