WITH moves AS (
    SELECT vendor_id, upper(trim(case_status, ' ')) AS from_status,
           lead(upper(trim(case_status, ' '))) OVER in_order AS to_status,
           date_diff('second', instant, lead(instant) OVER in_order) AS length
    FROM (SELECT DISTINCT * FROM ${timed_updates})
    WHERE vendor_id IS NOT NULL AND case_id IS NOT NULL AND case_status IS NOT NULL AND instant IS NOT NULL
    WINDOW in_order AS (PARTITION BY vendor_id, case_id ORDER BY instant, update_id)
)
SELECT vendor_id, from_status, to_status, count(*) AS moves, sum(length)::BIGINT AS total_seconds,
       max(length) AS max_seconds, median(length) AS median_seconds
FROM moves
WHERE length IS NOT NULL
GROUP BY ALL
