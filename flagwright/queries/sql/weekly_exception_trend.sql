WITH weeks AS (
    SELECT source_name, qc_rule_no, date_trunc('week', run_date)::DATE AS week_start,
           sum(record_count)::BIGINT AS exceptions
    FROM (SELECT DISTINCT * FROM ${dated_weekly_log})
    WHERE run_date IS NOT NULL AND qc_rule_no IS NOT NULL AND record_count IS NOT NULL
    GROUP BY ALL
)
SELECT w.source_name, w.qc_rule_no, w.week_start, w.exceptions,
       w.exceptions - max(e.exceptions) FILTER (e.week_start = w.week_start - 7) AS weekly_change,
       avg(e.exceptions) AS average_4w
FROM weeks w
JOIN weeks e ON e.source_name = w.source_name AND e.qc_rule_no = w.qc_rule_no
            AND e.week_start BETWEEN w.week_start - 21 AND w.week_start
GROUP BY w.source_name, w.qc_rule_no, w.week_start, w.exceptions
