WITH checks AS (
    SELECT DISTINCT vendor_id, case_id, batch_id, qc_rule_no
    FROM qc_results
    WHERE case_id IS NOT NULL AND batch_id IS NOT NULL AND qc_rule_no IS NOT NULL
), outcomes AS (
    SELECT f.*, min(l.batch_id) AS next_check, min(l.batch_id) FILTER (l.qc_rule_no = f.qc_rule_no) AS next_failure
    FROM checks f LEFT JOIN checks l ON l.vendor_id = f.vendor_id AND l.case_id = f.case_id AND l.batch_id > f.batch_id
    WHERE f.qc_rule_no <> 0
    GROUP BY ALL
)
SELECT vendor_id, batch_id, qc_rule_no,
       count(*) AS cases,
       count(next_check) FILTER (next_failure IS DISTINCT FROM next_check) AS fixed,
       count(*) FILTER (next_failure = next_check) AS still_failing,
       count(*) FILTER (next_check IS NULL) AS not_rechecked,
       fixed / nullif(count(next_check), 0) AS fix_rate
FROM outcomes
GROUP BY vendor_id, batch_id, qc_rule_no
