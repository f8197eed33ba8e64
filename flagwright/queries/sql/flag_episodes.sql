WITH seen AS (
    SELECT DISTINCT vendor_id, case_id, process_datetime, next_run,
           run_no - dense_rank() OVER (PARTITION BY vendor_id, case_id ORDER BY run_no) AS island
    FROM ${numbered_flags}
    WHERE case_id IS NOT NULL
)
SELECT vendor_id, case_id,
       (row_number() OVER (PARTITION BY vendor_id, case_id ORDER BY island))::INT AS episode_no,
       min(process_datetime) AS first_run, max(process_datetime) AS last_run, count(*)::INT AS run_count,
       CASE WHEN count(next_run) = count(*) THEN max(next_run) END AS cleared_at
FROM seen
GROUP BY vendor_id, case_id, island
