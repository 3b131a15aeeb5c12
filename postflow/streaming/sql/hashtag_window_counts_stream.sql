SELECT * FROM window_counts
