SELECT vendor_id, qc_rule_no, qc_rule, count(*) AS record_count
FROM ${vendor_route}
WHERE qc_rule_no <> 0
GROUP BY ALL
