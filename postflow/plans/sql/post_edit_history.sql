WITH deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY log_place)
        - row_number() OVER (PARTITION BY post_id, content ORDER BY log_place) AS island
    FROM tagged_posts WHERE post_id <> '' AND content IS NOT NULL
), versions AS (
    SELECT post_id, content, min(log_place) AS place, min(logged_at) AS valid_from, count(*) AS copies
    FROM deliveries GROUP BY post_id, content, island
)
SELECT post_id, (row_number() OVER post)::INTEGER AS version_no, content, valid_from,
    lead(valid_from) OVER post AS valid_to, lead(valid_from) OVER post IS NULL AS is_current, copies
FROM versions
WINDOW post AS (PARTITION BY post_id ORDER BY place)
