-- Each day's delays in order, among which the estimated quantiles must lie.
SELECT timezone('UTC', logged_at)::DATE AS log_day,
    list_sort(list(epoch_us(logged_at) - epoch_us(sent_at))) AS delays
FROM tagged_posts WHERE sent_at IS NOT NULL GROUP BY ALL
