SELECT vendor_id, record_id, batch_id, patient_id, case_id, product, case_status, quantity, checked_at,
       qc_rule_no, qc_rule
FROM ${results_by_settings}
WHERE file_name = 'conf.json'
