SELECT *,
       lag(failure_rate) OVER (PARTITION BY vendor_id ORDER BY batch_id) AS previous_rate,
       (rank() OVER (PARTITION BY batch_id ORDER BY failure_rate))::INT AS batch_rank
FROM (
    SELECT vendor_id, batch_id,
           count(DISTINCT record_id) AS records,
           count(DISTINCT record_id) FILTER (qc_rule_no <> 0) AS failed_records,
           records - count(DISTINCT record_id) FILTER (qc_rule_no IS NOT NULL) AS unevaluated_records,
           failed_records / records AS failure_rate
    FROM qc_results
    WHERE batch_id IS NOT NULL
    GROUP BY vendor_id, batch_id
)
