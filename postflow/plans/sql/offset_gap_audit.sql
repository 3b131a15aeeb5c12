SELECT topic_name, log_partition, lag(log_offset) OVER log + 1 AS first_missing,
    log_offset - 1 AS last_missing, log_offset - lag(log_offset) OVER log - 1 AS missing_count,
    lag(logged_at) OVER log AS logged_before, logged_at AS logged_after
FROM log_entries
WINDOW log AS (PARTITION BY topic_name, log_partition ORDER BY log_offset)
QUALIFY missing_count > 0
