SELECT week_start, patient_id, list_sort(list(DISTINCT vendor_id)) AS vendor_ids,
       count(DISTINCT (vendor_id, case_id)) FILTER (case_id <> '') AS case_count
FROM (
    SELECT date_trunc('week', process_datetime)::DATE AS week_start, upper(trim(vendor_id, ' ')) AS vendor_id,
           upper(trim(patient_id, ' ')) AS patient_id, upper(trim(case_id, ' ')) AS case_id
    FROM flagged_history
)
WHERE week_start IS NOT NULL AND vendor_id <> '' AND patient_id <> ''
GROUP BY ALL
HAVING count(DISTINCT vendor_id) > 1
