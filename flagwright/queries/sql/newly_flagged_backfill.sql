WITH flags AS ${numbered_flags},
seen AS (SELECT DISTINCT vendor_id, case_id, run_no, process_datetime FROM flags)
SELECT f.vendor_id, f.process_datetime, f.patient_id, f.case_id, f.qc_rule_no,
       (SELECT max(e.process_datetime) FROM seen e
        WHERE e.vendor_id = f.vendor_id AND e.case_id = f.case_id AND e.run_no < f.run_no) AS last_flagged_before
FROM flags f
ANTI JOIN seen s ON s.vendor_id = f.vendor_id AND s.case_id = f.case_id AND s.run_no = greatest(f.run_no - 1, 1)
