WITH words AS (
    SELECT DISTINCT post_id, word
    FROM (SELECT post_id, unnest(regexp_extract_all(content, '#?[\p{L}\p{N}_]+')) AS word FROM stored_posts)
    WHERE NOT starts_with(word, '#')
), word_totals AS (
    SELECT word, count(*) AS word_posts FROM words GROUP BY ALL
), tag_totals AS (
    SELECT hashtag, count(content) AS tag_posts FROM post_tags GROUP BY ALL
), joint AS (
    SELECT hashtag, word, count(*) AS joint_posts FROM post_tags JOIN words USING (post_id)
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT hashtag,
    (row_number() OVER (PARTITION BY hashtag ORDER BY joint_posts / word_posts DESC, joint_posts DESC, word))::INTEGER
        AS word_rank,
    word, joint_posts,
    joint_posts * (SELECT count(content) FROM stored_posts) / (tag_posts * word_posts) AS lift
FROM joint JOIN word_totals USING (word) JOIN tag_totals USING (hashtag)
QUALIFY word_rank <= 5
