WITH named AS (
    SELECT *, row_number() OVER (PARTITION BY sender_username ORDER BY send_time, post_id) AS place,
        row_number() OVER (PARTITION BY sender_username, sender_name ORDER BY send_time, post_id) AS name_place
    FROM stored_posts WHERE sender_username IS NOT NULL AND sender_name IS NOT NULL AND send_time IS NOT NULL
), periods AS (
    SELECT sender_username, sender_name, min(place) AS first_place, min(send_time) AS valid_from, count(*) AS posts
    FROM named GROUP BY sender_username, sender_name, place - name_place
)
SELECT sender_username, (row_number() OVER sender)::INTEGER AS period_no, sender_name, valid_from,
    lead(valid_from) OVER sender AS valid_to, posts
FROM periods
WINDOW sender AS (PARTITION BY sender_username ORDER BY first_place)
