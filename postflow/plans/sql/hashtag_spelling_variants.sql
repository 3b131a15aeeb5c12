WITH uses AS (
    SELECT post_id, hashtag, translate(hashtag,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' || chr(1610) || chr(1609) || chr(1603) || '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹' || chr(1600),
        'abcdefghijklmnopqrstuvwxyz' || chr(1740) || chr(1740) || chr(1705) || '01234567890123456789') AS folded
    FROM post_tags
), spellings AS (
    SELECT hashtag, folded, count(*) AS posts FROM uses GROUP BY ALL
), forms AS (
    SELECT folded, count(DISTINCT post_id) AS group_posts FROM uses GROUP BY ALL HAVING count(DISTINCT hashtag) > 1
)
SELECT hashtag, folded, first(hashtag) OVER (PARTITION BY folded ORDER BY posts DESC, hashtag) AS usual_spelling,
    posts, group_posts
FROM spellings JOIN forms USING (folded)
