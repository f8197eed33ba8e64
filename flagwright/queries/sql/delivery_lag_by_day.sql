SELECT vendor_id, timezone('Asia/Kolkata', timezone('UTC', received_at))::DATE AS india_date,
       count(*) AS updates, count(*) FILTER (delay < 0) AS future_dated,
       count(*) FILTER (delay > 86400) AS over_one_day, median(delay) FILTER (delay >= 0) AS median_lag_seconds
FROM (
    SELECT DISTINCT *, date_diff('second', instant, date_trunc('second', received_at)) AS delay
    FROM ${timed_updates}
    WHERE instant IS NOT NULL
)
GROUP BY ALL
