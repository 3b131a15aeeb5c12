SELECT r.log_partition, r.log_offset, min(t.logged_at) AS tagged_at,
    min(epoch_us(t.logged_at) - epoch_us(r.logged_at)) AS latency_micros
FROM raw_messages r
LEFT JOIN tagged_messages t
    ON t.msg_key = r.msg_key AND epoch_us(t.logged_at) - epoch_us(r.logged_at) BETWEEN 0 AND 599999999
GROUP BY ALL
