SELECT * FROM sender_day_counts
