SELECT hashtag, sum(own)::BIGINT AS posts, count(*) AS senders,
    first(sender_username ORDER BY own DESC, sender_username) AS top_sender,
    max(own) / sum(own) AS top_share, sum(own * own) / sum(own) / sum(own) AS concentration
FROM (
    SELECT hashtag, sender_username, count(*) AS own FROM post_tags WHERE sender_username IS NOT NULL GROUP BY ALL
)
GROUP BY ALL HAVING sum(own) > 2
