WITH RECURSIVE held AS MATERIALIZED ${case_rules},
unreached AS (
    SELECT 1 AS pick_no, case_no, qc_rule_no FROM held
    UNION ALL
    SELECT pick_no + 1, case_no, qc_rule_no
    FROM (
        SELECT *, first(qc_rule_no) OVER (ORDER BY gain DESC, qc_rule_no) AS best
        FROM (SELECT *, count(*) OVER (PARTITION BY qc_rule_no) AS gain FROM unreached)
    )
    QUALIFY NOT bool_or(qc_rule_no = best) OVER (PARTITION BY case_no)
), picks AS (
    SELECT pick_no, qc_rule_no, count(*) AS new_cases
    FROM unreached
    GROUP BY pick_no, qc_rule_no
    QUALIFY row_number() OVER (PARTITION BY pick_no ORDER BY new_cases DESC, qc_rule_no) = 1
)
SELECT *,
       (SELECT count(*) FROM held WHERE held.qc_rule_no = picks.qc_rule_no) AS all_cases,
       sum(new_cases) OVER (ORDER BY pick_no) / sum(new_cases) OVER () AS reached_share
FROM picks
