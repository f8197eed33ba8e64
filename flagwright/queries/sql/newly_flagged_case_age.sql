WITH received AS (
    SELECT vendor_id, case_id, case_status, age_text
    FROM case_updates JOIN ${timestamp_age} USING (update_id)
    QUALIFY row_number() OVER (PARTITION BY vendor_id, case_id ORDER BY received_at DESC, update_id DESC) = 1
)
SELECT vendor_id, case_id, list_sort(list_distinct(list(qc_rule_no))) AS rules, case_status, age_text
FROM ${newly_flagged_cases} LEFT JOIN received USING (vendor_id, case_id)
WHERE case_id IS NOT NULL
GROUP BY ALL
