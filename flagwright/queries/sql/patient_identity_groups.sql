WITH RECURSIVE mentions AS MATERIALIZED (
    SELECT DISTINCT nullif(upper(trim(vendor_id, ' ')), '') AS vendor_id,
                    nullif(upper(trim(case_id, ' ')), '') AS case_id,
                    upper(trim(patient_id, ' ')) AS patient_id
    FROM (FROM qc_results UNION ALL BY NAME FROM flagged_history)
    WHERE trim(patient_id, ' ') <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.patient_id AS one, b.patient_id AS other
    FROM mentions a JOIN mentions b USING (vendor_id, case_id)
), reached AS (
    SELECT patient_id, patient_id AS member FROM mentions
    UNION
    SELECT patient_id, other FROM reached JOIN links ON one = member
)
SELECT patient_id, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reached
GROUP BY ALL
