WITH failures AS (
    SELECT *, count(*) OVER (PARTITION BY qc_rule_no) AS records
    FROM (SELECT DISTINCT record_id, qc_rule_no FROM qc_results WHERE qc_rule_no <> 0)
), pairs AS (
    SELECT a.qc_rule_no AS rule_a, b.qc_rule_no AS rule_b, count(*) AS both_records,
           a.records AS a_records, b.records AS b_records
    FROM failures a JOIN failures b ON a.record_id = b.record_id AND a.qc_rule_no < b.qc_rule_no
    GROUP BY ALL
)
SELECT *,
       both_records / (a_records + b_records - both_records) AS jaccard,
       both_records * (SELECT count(DISTINCT record_id) FROM failures) / (a_records * b_records) AS lift
FROM pairs
