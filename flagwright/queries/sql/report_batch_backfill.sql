SELECT *, if(batch_id = max(batch_id) OVER (PARTITION BY vendor_id), stored_rows, 0) AS outbound_rows
FROM (
    SELECT vendor_id, batch_id,
           count(DISTINCT (patient_id, case_id, qc_rule_no, qc_rule)) FILTER (qc_rule_no <> 0) AS stored_rows
    FROM qc_results
    WHERE batch_id IS NOT NULL
    GROUP BY ALL
)
