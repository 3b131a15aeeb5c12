-- The exact counts that the search for heavy hashtags approximates.
SELECT hashtag, count(*) AS uses
FROM (SELECT unnest(hashtags) AS hashtag FROM tagged_posts)
WHERE hashtag <> '' GROUP BY ALL
