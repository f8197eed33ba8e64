WITH counts AS (
    SELECT vendor_id, process_datetime, run_no, qc_rule_no, count(DISTINCT case_id) AS cases
    FROM ${run_calendar}
    JOIN (SELECT DISTINCT vendor_id, qc_rule_no FROM flagged_history WHERE qc_rule_no <> 0) USING (vendor_id)
    LEFT JOIN flagged_history USING (vendor_id, process_datetime, qc_rule_no)
    GROUP BY ALL
)
SELECT vendor_id, process_datetime, qc_rule_no, cases,
       median(cases) OVER (PARTITION BY vendor_id, qc_rule_no ORDER BY run_no ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
           AS baseline
FROM counts
QUALIFY run_no > 4 AND cases >= 3 * baseline + 5
