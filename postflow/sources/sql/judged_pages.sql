-- Every feed page with its items, or with the reason why it has none to offer.
SELECT fetch_id, fetched_at,
    CASE WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN json_type(doc, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items' END AS reason,
    json_extract(doc, '$.items[*]') AS items
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM feed_pages)
