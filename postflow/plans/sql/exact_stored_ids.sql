-- The exact answers that the filter of stored ids approximates.
SELECT post_id, count(*) AS copies, post_id IN (SELECT post_id FROM stored_posts) AS is_stored
FROM tagged_posts WHERE post_id <> '' GROUP BY post_id
