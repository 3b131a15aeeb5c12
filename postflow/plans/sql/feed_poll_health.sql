WITH sightings AS (
    SELECT fetch_id, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at, fetch_id) = 1 AS is_new
    FROM (SELECT DISTINCT fetch_id, fetched_at, post_id FROM judged_items WHERE post_id IS NOT NULL)
), polls AS (
    SELECT fetch_id, fetched_at, reason, count(is_new) AS seen, count(*) FILTER (is_new) AS fresh
    FROM judged_pages LEFT JOIN sightings USING (fetch_id) GROUP BY ALL
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS fetch_hour, count(*) AS polls,
    count(reason) AS failed_polls, sum(seen)::BIGINT AS ids_seen, sum(fresh)::BIGINT AS new_ids,
    count(*) FILTER (reason IS NULL AND fresh = 0) AS idle_polls,
    count(*) FILTER (seen > 0 AND fresh = seen) AS all_new_polls
FROM polls GROUP BY ALL
