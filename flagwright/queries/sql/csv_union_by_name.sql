SELECT file_path,
       cells[list_position(names, 'vendor_id')] AS vendor_id,
       cells[list_position(names, 'case_id')] AS case_id,
       cells[list_position(names, 'site_code')] AS site_code,
       cells[list_position(names, 'case_status')] AS case_status,
       cells[list_position(names, 'status_time')] AS status_time,
       cells[list_position(names, 'note')] AS note
FROM ${delivery_records}
WHERE record_no > 1 AND len(cells) = len(names)
