SELECT update_id, vendor_id, status_time_text,
       CASE WHEN regexp_full_match(coalesce(status_time_text, ''), '[\t-\r\x{85}\pZ]*') THEN 'missing'
            WHEN has_shape THEN 'out_of_range'
            ELSE 'bad_format' END AS reason
FROM ${timed_updates}
WHERE instant IS NULL
