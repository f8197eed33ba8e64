WITH flags AS ${numbered_flags}
SELECT vendor_id, patient_id, case_id, qc_rule_no
FROM (FROM flags WHERE run_no = run_count)
ANTI JOIN (FROM flags WHERE run_no = greatest(run_count - 1, 1)) USING (vendor_id, case_id)
