WITH runs AS (
    SELECT DISTINCT vendor_id, process_datetime, date_trunc('week', process_datetime)::DATE AS week_start
    FROM flagged_history
), asked AS (
    SELECT source_name AS vendor_id, date_trunc('week', requested_at)::DATE AS week_start, count(*) AS requests
    FROM report_requests
    WHERE env = 'prod' AND source_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, (SELECT max(process_datetime) FROM runs r
           WHERE r.vendor_id = asked.vendor_id AND r.week_start < asked.week_start) AS last_run
FROM asked ANTI JOIN runs USING (vendor_id, week_start)
WHERE week_start BETWEEN (SELECT min(week_start) FROM runs) AND (SELECT max(week_start) FROM runs)
