SELECT CASE WHEN coalesce(trim(vendor_id, ' '), '') = '' THEN 'no_vendor'
            WHEN process_datetime IS NULL THEN 'no_run_time'
            ELSE 'stored' END AS outcome,
       vendor_id, process_datetime::DATE AS run_date, count(*) AS row_count, count(DISTINCT case_id) AS case_count
FROM flagged_history
GROUP BY ALL
