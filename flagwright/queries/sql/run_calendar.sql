SELECT *, row_number() OVER in_order AS run_no, count(*) OVER (PARTITION BY vendor_id) AS run_count,
       lead(process_datetime) OVER in_order AS next_run
FROM (
    SELECT DISTINCT vendor_id, process_datetime
    FROM flagged_history
    WHERE vendor_id IS NOT NULL AND process_datetime IS NOT NULL
)
WINDOW in_order AS (PARTITION BY vendor_id ORDER BY process_datetime)
