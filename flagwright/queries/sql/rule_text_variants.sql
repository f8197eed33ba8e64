SELECT *, row_number() OVER (PARTITION BY qc_rule_no ORDER BY row_count DESC, wording) = 1 AS is_main
FROM (
    SELECT qc_rule_no, lower(trim(qc_rule, ' ')) AS wording, count(*) AS row_count,
           count(DISTINCT qc_rule) AS spellings, min(checked_at) AS first_seen, max(checked_at) AS last_seen
    FROM (FROM qc_results UNION ALL BY NAME FROM qc_pharmacy_results)
    WHERE qc_rule_no <> 0 AND trim(qc_rule, ' ') <> ''
    GROUP BY ALL
)
