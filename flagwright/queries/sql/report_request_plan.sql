WITH settings AS (
    SELECT * FROM ${flat_settings} WHERE file_name = 'conf.json'
), judged AS (
    SELECT r.*, e.path_template, e.outbound_path,
           CASE WHEN v.vendor_id IS NULL THEN 'unknown_vendor'
                WHEN v.section_1 IS NULL OR v.section_2 IS NULL THEN 'no_section_name'
                WHEN e.env IS NULL THEN 'unknown_env'
                WHEN r.batch_id IS NULL THEN 'no_batch'
                ELSE 'ok' END AS outcome
    FROM report_requests r
    LEFT JOIN (SELECT DISTINCT vendor_id, section_1, section_2 FROM settings) v ON v.vendor_id = r.source_name
    LEFT JOIN settings e ON e.vendor_id = r.source_name AND e.env = r.env
)
SELECT request_id, outcome,
       CASE WHEN outcome = 'ok' THEN replace(path_template, '{batch_id}', batch_id) END AS report_path,
       CASE WHEN outcome = 'ok' THEN outbound_path END AS outbound_path,
       strftime(requested_at, '%B %d, %Y') AS day_label,
       strftime(requested_at, '%W %Y') AS week_label
FROM judged
