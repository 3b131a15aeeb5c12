-- Every version of a post that deduplication may pass on.
SELECT DISTINCT post_id, sent_at AS send_time, content, sender_username, hashtags FROM timely_posts
