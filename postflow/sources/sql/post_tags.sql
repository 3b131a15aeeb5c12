-- One row per stored post and distinct tag.
SELECT unnest(tags) AS hashtag, * FROM local_posts
