SELECT (row_number() OVER (ORDER BY activity_count DESC, persian_month, persian_day,
    sender_username NULLS LAST))::INTEGER AS line_no, *
FROM sender_day_counts
QUALIFY line_no <= 10
