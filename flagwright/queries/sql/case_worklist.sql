WITH failing AS (
    SELECT vendor_id, case_id,
           list_sort(list(DISTINCT qc_rule_no)) AS rules,
           count(DISTINCT record_id) AS failed_records,
           min(checked_at) AS first_failed,
           max(checked_at) AS last_failed,
           first(reviewer_note ORDER BY checked_at DESC NULLS LAST, reviewer_note DESC)
               FILTER (reviewer_note <> '') AS latest_note
    FROM qc_results
    WHERE qc_rule_no <> 0 AND case_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, NOT EXISTS (
    FROM qc_results p
    WHERE p.vendor_id = f.vendor_id AND p.case_id = f.case_id AND p.qc_rule_no = 0 AND p.checked_at > f.last_failed
) AS still_failing
FROM failing f
