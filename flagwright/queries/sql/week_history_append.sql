SELECT batch_id, vendor_id AS source_name, qc_rule_no, qc_rule, count(*) AS record_count,
       strftime(last_checked, '%W %Y') AS week_label
FROM (SELECT *, max(checked_at) OVER (PARTITION BY vendor_id, batch_id) AS last_checked FROM qc_results)
WHERE batch_id IS NOT NULL AND qc_rule_no <> 0
GROUP BY ALL
