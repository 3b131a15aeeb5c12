-- Every day of the Solar Hijri years 1300 to 1499, counted off from 1300/01/01.
SELECT printf('%04d/%02d/%02d', y, m, d) AS persian_date,
    DATE '1921-03-21' + (row_number() OVER (ORDER BY y, m, d) - 1)::INTEGER AS tehran_day
FROM range(1300, 1500) years(y), range(1, 13) months(m), range(1, 32) days(d)
WHERE d <= CASE WHEN m <= 6 THEN 31 WHEN m <= 11 OR (25 * y + 11) % 33 < 8 THEN 30 ELSE 29 END
