WITH entries AS (
    SELECT true AS in_rule_log, vendor_name AS vendor_id, qc_rule_no, record_count,
           (SELECT min(requested_at)::DATE FROM report_requests r
            WHERE r.env = 'prod' AND r.source_name = l.vendor_name AND r.batch_id = l.batch_id) AS run_date
    FROM rule_count_log l
    UNION ALL
    SELECT false, source_name, qc_rule_no, record_count, run_date FROM ${dated_weekly_log}
)
SELECT vendor_id, run_date, qc_rule_no,
       count(*) FILTER (in_rule_log) AS rule_log_rows,
       count(*) FILTER (NOT in_rule_log) AS weekly_log_rows,
       coalesce(sum(record_count) FILTER (in_rule_log), 0)::BIGINT AS rule_log_total,
       coalesce(sum(record_count) FILTER (NOT in_rule_log), 0)::BIGINT AS weekly_log_total
FROM entries
GROUP BY ALL
HAVING rule_log_rows <> weekly_log_rows OR rule_log_total <> weekly_log_total
