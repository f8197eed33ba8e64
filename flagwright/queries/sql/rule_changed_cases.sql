WITH sets AS (
    SELECT vendor_id, case_id, process_datetime, run_no, list_sort(list_distinct(list(nullif(qc_rule_no, 0)))) AS rules
    FROM ${numbered_flags}
    GROUP BY ALL
)
SELECT b.vendor_id, b.case_id, b.process_datetime,
       [r FOR r IN b.rules IF NOT list_contains(a.rules, r)] AS added_rules,
       [r FOR r IN a.rules IF NOT list_contains(b.rules, r)] AS dropped_rules,
       [r FOR r IN a.rules IF list_contains(b.rules, r)] AS kept_rules
FROM sets a JOIN sets b ON a.vendor_id = b.vendor_id AND a.case_id = b.case_id AND a.run_no + 1 = b.run_no
WHERE a.rules <> b.rules
