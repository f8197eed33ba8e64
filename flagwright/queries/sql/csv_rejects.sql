SELECT file_path, len(cells)::INT AS cell_count, cells
FROM ${delivery_records}
WHERE record_no > 1 AND len(cells) <> 6
