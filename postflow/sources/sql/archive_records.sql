-- The eight-field records of all archive files. A body is cut into fields with their delimiters,
-- and a field that ends in a line feed ends its record.
WITH tokens AS (
    SELECT file_name, written_at, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(body || chr(10), '(?s)("([^"\\]|\\.)*("|$)|[^\t\n]*)([\t\n]|$)') AS found
        FROM archive_files
    )
), fields AS (
    SELECT *, left(token, -1) AS field, place < max(place) OVER (PARTITION BY file_name) AS is_closed,
        count(*) FILTER (ends_with(token, chr(10))) OVER (PARTITION BY file_name ORDER BY place
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS record_no
    FROM tokens WHERE token <> ''
), records AS (
    SELECT file_name, written_at, record_no, bool_and(is_closed) AS is_closed,
        list(nullif(CASE WHEN starts_with(field, '"')
            THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g') ELSE field END, '') ORDER BY place) AS f
    FROM fields WHERE record_no > 0 GROUP BY ALL
)
SELECT file_name, written_at, record_no, is_closed, f[1] AS post_id, f[2] AS content, f[3] AS send_time,
    f[4] AS send_time_persian, f[5] AS sender_name, f[6] AS sender_username, f[7] AS post_type,
    f[8] AS hashtags,
    CASE WHEN regexp_full_match(f[3], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
        THEN try_cast(f[3] AS TIMESTAMPTZ) END AS sent_at
FROM records WHERE len(f) = 8
