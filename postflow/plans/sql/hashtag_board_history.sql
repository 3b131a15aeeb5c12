WITH marks AS (
    SELECT DISTINCT to_timestamp((floor(epoch(logged_at) / 600) + 1) * 600) AS shown_at
    FROM tagged_posts WHERE sent_at IS NOT NULL AND hashtags IS NOT NULL
), lines AS (
    SELECT shown_at, window_start, window_end, hashtag, count(*) AS use_count
    FROM window_uses JOIN tagged_posts USING (log_place) JOIN marks ON logged_at < shown_at
    WHERE hashtag IS NOT NULL GROUP BY ALL HAVING count(*) > 2
)
SELECT shown_at,
    row_number() OVER (PARTITION BY shown_at ORDER BY window_start DESC, use_count DESC, hashtag)::INTEGER AS line_no,
    window_start, window_end, hashtag, use_count
FROM lines QUALIFY line_no <= 20
