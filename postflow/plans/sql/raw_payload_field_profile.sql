WITH used AS (SELECT * FROM raw_posts WHERE payload_type = 'OBJECT')
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind) ELSE 'number' END AS json_type,
    count(*) AS messages, count(*) / (SELECT count(*) FROM used) AS share,
    min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM (
    SELECT logged_at, unnest(json_keys(payload)) AS field_name, unnest(json_type(payload, '$.*')) AS kind
    FROM used
)
GROUP BY 1, 2
