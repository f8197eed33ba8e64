SELECT vendor_id, run_count,
       max(process_datetime) AS latest_run,
       min(process_datetime) AS previous_run,
       count(*) FILTER (run_no = run_count) AS latest_rows,
       count(*) FILTER (run_no = greatest(run_count - 1, 1)) AS previous_rows
FROM ${numbered_flags}
WHERE run_no >= run_count - 1
GROUP BY ALL
