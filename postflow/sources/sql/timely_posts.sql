-- The usable messages that were logged within a day after they were sent.
SELECT * FROM usable_posts
WHERE epoch_us(logged_at) - epoch_us(sent_at) BETWEEN 0 AND 86400000000
