-- The exact figures that the sketches of senders per tag and week approximate.
SELECT hashtag, date_trunc('week', send_day + 2)::DATE - 2 AS week_start, count(*) AS posts,
    count(DISTINCT sender_username) AS senders
FROM post_tags WHERE send_day IS NOT NULL AND sender_username IS NOT NULL
GROUP BY GROUPING SETS ((hashtag, week_start), (hashtag))
