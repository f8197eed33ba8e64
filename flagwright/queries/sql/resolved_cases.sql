WITH flags AS ${numbered_flags}
SELECT vendor_id, case_id, process_datetime AS last_flagged, next_run AS resolved_at,
       list_sort(list_distinct(list(qc_rule_no))) AS rules
FROM (FROM flags WHERE run_no = run_count - 1 AND case_id IS NOT NULL)
ANTI JOIN (FROM flags WHERE run_no = run_count) USING (vendor_id, case_id)
GROUP BY ALL
