SELECT n.vendor_id, n.case_id, min(p.case_id) AS previous_spelling, flag_rows
FROM (SELECT vendor_id, case_id, count(*) AS flag_rows FROM ${newly_flagged_cases} GROUP BY ALL) n
JOIN ${numbered_flags} p ON p.vendor_id = n.vendor_id AND upper(trim(p.case_id, ' ')) = upper(trim(n.case_id, ' '))
WHERE p.run_no = p.run_count - 1 AND trim(n.case_id, ' ') <> ''
GROUP BY ALL
