WITH seen AS (
    SELECT *, lag(run_no) OVER in_order AS seen_before, lead(run_no) OVER in_order AS seen_next
    FROM (SELECT DISTINCT vendor_id, case_id, run_no FROM ${numbered_flags} WHERE case_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY vendor_id, case_id ORDER BY run_no)
)
SELECT r.vendor_id, r.process_datetime,
       count(case_id) AS flagged,
       count(case_id) FILTER (seen_before IS NULL) AS first_time,
       count(case_id) FILTER (seen_before < r.run_no - 1) AS returned,
       count(case_id) FILTER (seen_before = r.run_no - 1) AS carried,
       (SELECT count(*) FROM seen p
        WHERE p.vendor_id = r.vendor_id AND p.run_no = r.run_no - 1 AND p.seen_next IS DISTINCT FROM r.run_no)
           AS resolved
FROM ${run_calendar} r LEFT JOIN seen s ON s.vendor_id = r.vendor_id AND s.run_no = r.run_no
GROUP BY r.vendor_id, r.process_datetime, r.run_no
