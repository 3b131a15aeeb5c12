WITH archived AS (
    SELECT fetched_at, fetch_id, item_index,
        nullif(regexp_replace(COLUMNS(* EXCLUDE (fetched_at, fetch_id, item_index)),
            '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')
    FROM (
        SELECT fetched_at, fetch_id, item_index, post_id, item ->> 'content' AS content,
            item ->> 'sendTime' AS send_time, item ->> 'sendTimePersian' AS send_time_persian,
            item ->> 'senderName' AS sender_name, item ->> 'senderUsername' AS sender_username,
            item ->> 'type' AS post_type
        FROM judged_items WHERE reason IS NULL
    )
)
SELECT post_id, content,
    CASE WHEN regexp_full_match(send_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
        THEN try_cast(send_time AS TIMESTAMPTZ) END AS send_time,
    send_time_persian, sender_name, sender_username, post_type,
    nullif(array_to_string(regexp_extract_all(content, '#([\p{L}\p{N}_]+)', 1), ','), '') AS hashtags
FROM archived WHERE post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at, fetch_id, item_index) = 1
