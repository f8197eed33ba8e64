SELECT file_path, modified_at, cells[1] AS vendor_id, cells[2] AS case_id, cells[3] AS site_code,
       cells[4] AS case_status, cells[5] AS status_time, cells[6] AS note
FROM ${delivery_records}
WHERE record_no > 1 AND len(cells) = 6
