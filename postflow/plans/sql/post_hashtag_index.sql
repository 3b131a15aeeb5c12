SELECT hashtag, post_id, min(place)::INTEGER AS first_position, count(*)::INTEGER AS uses,
    send_time, sender_username
FROM (
    SELECT *, unnest(pieces) AS hashtag, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, regexp_extract_all(hashtags, '[^,]+') AS pieces FROM stored_posts)
)
GROUP BY ALL
