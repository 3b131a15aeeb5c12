-- The position and time of every message of both topics.
SELECT 'raw_messages' AS topic_name, log_partition, log_offset, logged_at FROM raw_messages
UNION ALL
SELECT 'tagged_messages', log_partition, log_offset, logged_at FROM tagged_messages
