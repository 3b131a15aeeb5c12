-- Every raw message with its JSON document; id and content are null unless they are JSON strings.
SELECT log_partition, log_offset, logged_at, doc,
    CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN doc ->> 'id' END AS post_id,
    CASE WHEN json_type(doc, '$.content') = 'VARCHAR' THEN doc ->> 'content' END AS content,
    json_type(doc, '$."raw-data"') AS payload_type,
    json_extract(doc, '$."raw-data"') AS payload,
    regexp_extract_all(doc ->> 'content', '#([\p{L}\p{N}_]+)', 1) AS hashtags,
    row_number() OVER (ORDER BY logged_at, log_partition, log_offset) AS log_place
FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS doc FROM raw_messages)
