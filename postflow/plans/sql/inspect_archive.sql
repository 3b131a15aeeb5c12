WITH cells AS (
    SELECT unnest(range(1, 9)) AS field_no,
        unnest([post_id, content, epoch_us(sent_at)::VARCHAR, send_time_persian, sender_name,
            sender_username, post_type, hashtags]) AS cell
    FROM archive_records WHERE ends_with(file_name, '.csv')
), fields AS (
    SELECT unnest(range(1, 9)) AS field_no,
        unnest(['id', 'content', 'sendTime', 'sendTimePersian', 'senderName', 'senderUsername', 'type',
            'hashtags']) AS field_name
)
SELECT fields.field_no::INTEGER AS field_no, field_name,
    CASE WHEN field_name = 'sendTime' THEN 'timestamp' ELSE 'string' END AS field_type,
    count(cells.field_no) AS records, count(cells.field_no) - count(cell) AS nulls,
    count(DISTINCT cell) AS distinct_values,
    max(length(cell)) FILTER (field_name <> 'sendTime') AS max_chars
FROM fields LEFT JOIN cells ON cells.field_no = fields.field_no
GROUP BY fields.field_no, field_name
