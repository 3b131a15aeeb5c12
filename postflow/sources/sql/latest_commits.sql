-- Each consumer's latest commit on each partition.
SELECT * FROM consumer_offsets
QUALIFY row_number() OVER (PARTITION BY consumer_name, topic_name, log_partition
    ORDER BY committed_at DESC, next_offset DESC) = 1
