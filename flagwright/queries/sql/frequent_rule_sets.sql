-- Level by level: every frequent set is extended by each greater rule of the cases that hold it.
WITH RECURSIVE held AS MATERIALIZED ${case_rules},
total AS (SELECT count(DISTINCT case_no) AS n FROM held),
holders AS (
    SELECT DISTINCT case_no, []::INT[] AS rules FROM held
    UNION ALL
    SELECT case_no, list_append(h.rules, qc_rule_no)
    FROM holders h JOIN held USING (case_no)
    WHERE h.rules = [] OR qc_rule_no > h.rules[-1]
    QUALIFY count(*) OVER (PARTITION BY h.rules, qc_rule_no) * 100 >= greatest(500, (FROM total))
)
SELECT rules, count(*) AS cases, count(*) / (FROM total) AS support
FROM holders
WHERE rules <> []
GROUP BY rules
