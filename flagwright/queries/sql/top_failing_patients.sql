SELECT vendor_id,
       (row_number() OVER (PARTITION BY vendor_id ORDER BY failed_records DESC, patient_id))::INT AS place,
       patient_id, failed_records, rule_count
FROM (
    SELECT vendor_id, patient_id, count(DISTINCT record_id) AS failed_records, count(DISTINCT qc_rule_no) AS rule_count
    FROM qc_results
    WHERE qc_rule_no <> 0 AND patient_id <> ''
    GROUP BY ALL
)
QUALIFY place <= 10
