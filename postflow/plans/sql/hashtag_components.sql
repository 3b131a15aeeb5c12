WITH RECURSIVE reached AS (
    SELECT DISTINCT hashtag, hashtag AS origin FROM post_tags
    UNION
    SELECT other, origin FROM reached JOIN tag_links USING (hashtag) WHERE origin < other
)
SELECT hashtag, component, count(*) OVER (PARTITION BY component) AS component_size, coalesce(links, 0) AS links
FROM (SELECT hashtag, min(origin) AS component FROM reached GROUP BY ALL)
LEFT JOIN (SELECT hashtag, count(*) AS links FROM tag_links GROUP BY ALL) USING (hashtag)
