WITH used AS (
    SELECT content, sender_username AS sender, epoch_us(send_time) AS micros FROM local_posts WHERE len(tags) > 0
)
SELECT a.sender AS sender_a, b.sender AS sender_b, count(DISTINCT a.content) AS shared_texts,
    min(abs(a.micros - b.micros)) // 1000000 AS closest_seconds
FROM used a JOIN used b ON a.content = b.content AND a.sender < b.sender AND abs(a.micros - b.micros) <= 600000000
GROUP BY ALL HAVING shared_texts >= 2
