WITH expected AS (SELECT ['vendor_id', 'case_id', 'site_code', 'case_status', 'status_time', 'note'])
SELECT file_path,
       CASE WHEN NOT regexp_full_match(file_path, 'inbox/[^/]*\.csv') THEN 'ignored'
            WHEN names IS NULL THEN 'empty'
            WHEN names = (FROM expected) THEN 'ok'
            WHEN list_sort(names) = list_sort((FROM expected)) THEN 'reordered'
            WHEN len(names) = 6 THEN 'renamed'
            ELSE 'other_width' END AS verdict,
       names AS header,
       count(*) FILTER (record_no > 1) AS data_records,
       count(*) FILTER (len(cells) <> len(names)) AS ragged_records
FROM csv_files LEFT JOIN ${delivery_records} USING (file_path)
GROUP BY file_path, names
