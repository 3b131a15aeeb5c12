-- The pairs of tags that more than two stored posts have, in both directions.
SELECT a.hashtag AS hashtag, b.hashtag AS other, count(*) AS weight
FROM post_tags a JOIN post_tags b ON a.post_id = b.post_id AND a.hashtag <> b.hashtag
GROUP BY ALL HAVING count(*) > 2
