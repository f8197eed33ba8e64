SELECT vendor_id, upper(trim(case_status, ' ')) AS case_status,
       CASE WHEN age < 7 THEN '0-6' WHEN age < 30 THEN '7-29' WHEN age < 90 THEN '30-89'
            WHEN age < 365 THEN '90-364' ELSE '365+' END AS age_bucket,
       count(*) AS cases, max(age)::INT AS oldest_days
FROM (
    SELECT *, date_diff('second', instant, TIMESTAMP '2025-02-28 23:30:00') // 86400 AS age
    FROM ${timed_updates}
    WHERE vendor_id IS NOT NULL AND case_id IS NOT NULL AND instant <= TIMESTAMP '2025-02-28 23:30:00'
    QUALIFY row_number() OVER (PARTITION BY vendor_id, case_id ORDER BY instant DESC, update_id DESC) = 1
)
GROUP BY 1, 2, 3
