-- The tagged messages with an id and a valid send time.
SELECT * FROM tagged_posts WHERE post_id <> '' AND sent_at IS NOT NULL
