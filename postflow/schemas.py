"""Schemas for each pipeline stage, from the feed to the posts table."""

# Column name -> JSON field name for the seven string fields of a post.
POST_FIELDS = {
    "post_id": "id",
    "content": "content",
    "send_time": "sendTime",
    "send_time_persian": "sendTimePersian",
    "sender_name": "senderName",
    "sender_username": "senderUsername",
    "post_type": "type",
}

# Tagged messages, archive records and stored posts include hashtags as an eighth field.
TAGGED_FIELDS = {**POST_FIELDS, "hashtags": "hashtags"}

# JSON field of a raw message that holds the original feed item.
RAW_PAYLOAD = "raw-data"

# A message's position in its topic, and the sort key that totally orders a topic's messages.
LOG_POSITION = ("log_partition", "log_offset")
LOG_ORDER = ("logged_at", *LOG_POSITION)
MESSAGE_COLUMNS = ("msg_key", "msg_value", *LOG_POSITION, "logged_at")

FEED_PAGE_SCHEMA = "fetch_id bigint, fetched_at timestamp, status_code int, body string"
MESSAGE_SCHEMA = (
    "msg_key binary, msg_value binary, log_partition bigint, log_offset bigint, "
    "logged_at timestamp"
)
REJECTED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, reason string"
CONSUMER_OFFSET_SCHEMA = (
    "consumer_name string, topic_name string, log_partition bigint, next_offset bigint, "
    "committed_at timestamp"
)
ARCHIVE_FILE_SCHEMA = "file_name string, written_at timestamp, body string"
ARCHIVE_MANIFEST_SCHEMA = (
    "file_name string, batch_id bigint, size_bytes bigint, written_at timestamp"
)
STORED_POST_SCHEMA = (
    "post_id string, content string, send_time timestamp, send_time_persian string, "
    "sender_name string, sender_username string, post_type string, hashtags string"
)
