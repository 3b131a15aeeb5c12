WITH timed AS (
    SELECT post_type, hour(tehran_time) AS local_hour, dayname(tehran_time) AS weekday
    FROM local_posts WHERE send_time IS NOT NULL
), grid AS (
    SELECT post_type, unnest(range(24))::INTEGER AS local_hour FROM (SELECT DISTINCT post_type FROM timed)
)
SELECT g.post_type, g.local_hour,
    count(*) FILTER (weekday = 'Saturday') AS sat, count(*) FILTER (weekday = 'Sunday') AS sun,
    count(*) FILTER (weekday = 'Monday') AS mon, count(*) FILTER (weekday = 'Tuesday') AS tue,
    count(*) FILTER (weekday = 'Wednesday') AS wed, count(*) FILTER (weekday = 'Thursday') AS thu,
    count(*) FILTER (weekday = 'Friday') AS fri
FROM grid g LEFT JOIN timed t ON t.post_type IS NOT DISTINCT FROM g.post_type AND t.local_hour = g.local_hour
GROUP BY ALL
