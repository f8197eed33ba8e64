SELECT dense_rank() OVER (ORDER BY vendor_id, case_id) AS case_no, qc_rule_no
FROM (SELECT DISTINCT vendor_id, case_id, qc_rule_no FROM qc_results WHERE qc_rule_no <> 0 AND case_id IS NOT NULL)
