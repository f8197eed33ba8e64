WITH counted AS (
    SELECT vendor_id, field_name, value, count(*) AS n, trim(value, ' ') <> '' AS filled
    FROM qc_results
    UNPIVOT INCLUDE NULLS (
        value FOR field_name IN (patient_id, case_id, product, case_status, payer_type, intake_channel)
    )
    GROUP BY ALL
)
SELECT vendor_id, field_name,
       sum(n)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (NOT filled), 0)::BIGINT AS blank_count,
       count(*) FILTER (filled) AS distinct_values,
       count(DISTINCT upper(trim(value, ' '))) FILTER (filled) AS distinct_folded,
       first(value ORDER BY n DESC, value) FILTER (filled) AS top_value,
       coalesce(max(n) FILTER (filled), 0) AS top_count
FROM counted
GROUP BY ALL
