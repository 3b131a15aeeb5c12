SELECT r.log_partition, log_offset, post_id, hashtags
FROM raw_posts r
LEFT JOIN latest_commits c
    ON c.log_partition = r.log_partition AND consumer_name = 'tagger' AND topic_name = 'raw_messages'
WHERE payload_type IS NOT NULL AND post_id IS NOT NULL AND content IS NOT NULL
    AND (next_offset IS NULL OR log_offset >= next_offset)
