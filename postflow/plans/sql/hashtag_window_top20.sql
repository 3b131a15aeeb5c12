SELECT (row_number() OVER (ORDER BY window_start DESC, use_count DESC, hashtag))::INTEGER AS line_no, *
FROM window_counts
QUALIFY line_no <= 20
