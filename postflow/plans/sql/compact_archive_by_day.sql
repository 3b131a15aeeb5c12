SELECT timezone('Asia/Tehran', sent_at)::DATE AS send_day, sum(copies)::BIGINT AS records_read,
    count(*) AS records_written, count(DISTINCT post_id) AS posts,
    coalesce(sum(length(content)), 0)::BIGINT AS content_chars
FROM (
    SELECT * EXCLUDE (file_name, written_at, record_no), count(*) AS copies
    FROM archive_records
    WHERE post_id IS NOT NULL AND file_name IN (SELECT file_name FROM archive_manifest)
    GROUP BY ALL
)
GROUP BY ALL
