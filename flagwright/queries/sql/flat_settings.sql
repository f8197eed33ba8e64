WITH documents AS (
    SELECT file_name, CASE WHEN json_valid(content) THEN content -> '$.conf_json.qc_details' END AS details
    FROM report_settings
), vendors AS (
    SELECT file_name, details, key[:-10] AS v
    FROM (SELECT *, unnest(json_keys(details)) AS key FROM documents)
    WHERE ends_with(key, '_qc_table')
), environments AS (
    SELECT *, unnest(coalesce(nullif(json_keys(details -> (v || '_qc_details')), []), [NULL])) AS env
    FROM vendors
)
SELECT file_name, upper(v) AS vendor_id, env,
       details ->> 'qc_bucket' AS bucket,
       details ->> (v || '_qc_table') AS qc_table,
       details ->> (v || '_qc_columns') AS qc_columns,
       details ->> (v || '_file_name') AS base_name,
       if(json_type(details -> 'sheet_1') = 'OBJECT', details -> 'sheet_1' ->> upper(v), details ->> 'sheet_1')
           AS section_1,
       if(json_type(details -> 'sheet_2') = 'OBJECT', details -> 'sheet_2' ->> upper(v), details ->> 'sheet_2')
           AS section_2,
       coalesce(details ->> 'sheet_3', 'Newly Flagged Cases') AS section_3,
       details -> (v || '_qc_details') -> env ->> 'csv_file_path' AS path_template,
       details -> (v || '_qc_details') -> env ->> 'qc_outbound_path' AS outbound_path
FROM environments
