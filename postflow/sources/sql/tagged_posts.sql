-- Every tagged message with its fields. A value that is no JSON object has all of them null.
SELECT *,
    CASE WHEN regexp_full_match(send_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
        THEN try_cast(send_time AS TIMESTAMPTZ) END AS sent_at,
    CASE WHEN hashtags IS NOT NULL THEN coalesce(array_to_string(hashtags, ','), '') END AS joined_tags,
    row_number() OVER (ORDER BY logged_at, log_partition, log_offset) AS log_place
FROM (
    SELECT msg_key, msg_value, log_partition, log_offset, logged_at,
        coalesce(json_type(doc) = 'OBJECT', false) AS readable,
        doc ->> 'id' AS post_id,
        doc ->> 'content' AS content,
        doc ->> 'sendTime' AS send_time,
        doc ->> 'sendTimePersian' AS send_time_persian,
        doc ->> 'senderName' AS sender_name,
        doc ->> 'senderUsername' AS sender_username,
        doc ->> 'type' AS post_type,
        CASE WHEN json_type(doc, '$.hashtags') = 'ARRAY' THEN doc ->> '$.hashtags[*]' END AS hashtags
    FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS doc FROM tagged_messages)
)
