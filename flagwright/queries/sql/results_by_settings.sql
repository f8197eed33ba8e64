-- Every configured vendor's rows, once per settings file.
SELECT s.file_name, s.qc_columns, s.vendor_id, r.* EXCLUDE (vendor_id)
FROM (SELECT DISTINCT file_name, vendor_id, qc_table, qc_columns FROM ${flat_settings}) s
JOIN (
    SELECT 'qc_results' AS qc_table, * FROM qc_results
    UNION ALL BY NAME
    SELECT 'qc_pharmacy_results' AS qc_table,
           * RENAME (dispense_id AS record_id, patient_ref AS patient_id, case_ref AS case_id)
    FROM qc_pharmacy_results
) r ON r.qc_table = s.qc_table AND coalesce(r.vendor_id, '') = if(s.qc_table = 'qc_results', s.vendor_id, '')
