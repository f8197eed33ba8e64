SELECT f.*, u.update_id, u.case_status, u.instant AS status_utc
FROM (SELECT DISTINCT vendor_id, case_id, process_datetime FROM ${numbered_flags} WHERE case_id IS NOT NULL) f
LEFT JOIN ${timed_updates} u ON u.vendor_id = f.vendor_id AND u.case_id = f.case_id AND u.instant <= f.process_datetime
QUALIFY row_number() OVER (
    PARTITION BY f.vendor_id, f.case_id, f.process_datetime ORDER BY u.instant DESC, u.update_id DESC
) = 1
