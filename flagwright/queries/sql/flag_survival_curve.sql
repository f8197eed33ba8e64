SELECT *, product(1 - cleared / at_risk) OVER (PARTITION BY vendor_id ORDER BY run_no) AS survival
FROM (
    SELECT vendor_id, k::INT AS run_no, count(*) AS at_risk, count(*) FILTER (k = run_count) AS cleared
    FROM (SELECT *, unnest(generate_series(1, run_count - (cleared_at IS NULL)::INT)) AS k FROM ${flag_episodes})
    GROUP BY ALL
)
