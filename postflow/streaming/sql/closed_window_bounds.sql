-- For each closed window and tag, the uses that came before it closed and all of its uses.
WITH clocks AS (
    SELECT log_place, timezone('Asia/Tehran', sent_at) AS clock FROM tagged_posts
), closings AS (
    SELECT window_end, min(clocks.log_place) AS closed_at
    FROM (SELECT DISTINCT window_end FROM window_uses)
    JOIN clocks ON clock >= window_end + INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT window_start, window_end, hashtag,
    count(*) FILTER (log_place < closed_at) AS uses_in_time, count(*) AS all_uses
FROM window_uses JOIN closings USING (window_end)
WHERE hashtag IS NOT NULL
GROUP BY ALL
