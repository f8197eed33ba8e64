SELECT ['vendor_rule', 'vendor', 'rule', 'all'][1 + grouping(vendor_id, qc_rule_no)] AS level,
       vendor_id, qc_rule_no,
       count(*) AS failed_rows,
       count(DISTINCT (vendor_id, patient_id, case_id, qc_rule_no, qc_rule)) AS detail_rows,
       count(DISTINCT (vendor_id, case_id)) FILTER (case_id IS NOT NULL) AS cases,
       count(DISTINCT patient_id) AS patients
FROM qc_results
WHERE qc_rule_no <> 0
GROUP BY CUBE (vendor_id, qc_rule_no)
