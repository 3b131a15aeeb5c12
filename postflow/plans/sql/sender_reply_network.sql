WITH posts AS (
    SELECT post_id, doc ->> 'senderUsername' AS sender_username,
        CASE WHEN regexp_full_match(doc ->> 'sendTime', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
            THEN try_cast(doc ->> 'sendTime' AS TIMESTAMPTZ) END AS send_time,
        CASE WHEN json_type(payload, '$.parentId') = 'VARCHAR' THEN payload ->> 'parentId' END AS parent_id
    FROM raw_posts WHERE payload_type = 'OBJECT' AND post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY log_place) = 1
), parents AS (
    SELECT post_id, sender_username, send_time FROM posts
    UNION ALL
    SELECT post_id, sender_username, send_time FROM stored_posts ANTI JOIN posts USING (post_id)
), pairs AS (
    SELECT a.sender_username, p.sender_username AS parent_username, count(*) AS answers,
        median(epoch_us(a.send_time) - epoch_us(p.send_time)) / 1e6 AS median_delay_seconds
    FROM posts a JOIN parents p ON a.parent_id = p.post_id AND a.sender_username <> p.sender_username
    GROUP BY ALL
)
SELECT a.sender_username, a.parent_username, a.answers, coalesce(b.answers, 0) AS answers_back, a.median_delay_seconds
FROM pairs a LEFT JOIN pairs b ON a.sender_username = b.parent_username AND a.parent_username = b.sender_username
