SELECT file_name, batch_id, size_bytes AS committed_bytes, strlen(body) AS actual_bytes,
    CASE WHEN batch_id IS NULL THEN 'uncommitted' WHEN body IS NULL THEN 'missing'
        WHEN strlen(body) <> size_bytes THEN 'size_mismatch' ELSE 'ok' END AS file_status
FROM archive_files FULL JOIN (SELECT DISTINCT * FROM archive_manifest) USING (file_name)
