SELECT consumer_name, topic_name, log_partition, next_offset, max(log_offset) + 1 AS end_offset,
    count(*) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS pending_messages,
    min(logged_at) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS oldest_pending_at
FROM (SELECT DISTINCT consumer_name, topic_name FROM consumer_offsets)
JOIN log_entries USING (topic_name)
LEFT JOIN latest_commits USING (consumer_name, topic_name, log_partition)
GROUP BY ALL
