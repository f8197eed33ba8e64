SELECT coalesce(COLUMNS(*)::VARCHAR, '') AS "\0"
FROM (
    SELECT record_id, vendor_id, case_id, referral_date, copay_amount, qc_rule_no, qc_rule, reviewer_note
    FROM qc_results
    WHERE qc_rule_no <> 0
)
