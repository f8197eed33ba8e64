WITH flags AS (
    SELECT *, process_datetime + INTERVAL 1 HOUR AS report_time FROM ${numbered_flags} WHERE case_id IS NOT NULL
), judged AS (
    SELECT f.vendor_id, f.process_datetime, f.case_id,
           count(p.case_id) = 0 AS new_by_all,
           bool_or(coalesce(f.loaded_at <= f.report_time, true))
               AND count(p.case_id) FILTER (coalesce(p.loaded_at <= f.report_time, true)) = 0 AS new_then
    FROM flags f LEFT JOIN flags p ON p.vendor_id = f.vendor_id AND p.case_id = f.case_id AND p.run_no = f.run_no - 1
    WHERE f.run_no > 1
    GROUP BY ALL
)
SELECT vendor_id, process_datetime, case_id, if(new_by_all, 'missed', 'withdrawn') AS correction
FROM judged
WHERE new_by_all <> new_then
