-- The uses per sliding window and tag, where there are more than two.
SELECT window_start, window_end, hashtag, count(*) AS use_count
FROM window_uses WHERE hashtag IS NOT NULL
GROUP BY ALL HAVING count(*) > 2
