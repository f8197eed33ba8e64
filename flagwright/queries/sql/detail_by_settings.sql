-- SQL cannot run a select list that it reads as data, so the two expressions in use are spelled out.
SELECT DISTINCT file_name, vendor_id,
       CASE WHEN contains(qc_columns, 'patient_id') THEN patient_id END AS patient_id,
       CASE WHEN contains(qc_columns, 'upper(trim(case_id))') THEN upper(trim(case_id, ' '))
            WHEN contains(qc_columns, 'case_id') THEN case_id END AS case_id,
       CASE WHEN contains(qc_columns, 'product') THEN product END AS product,
       CASE WHEN contains(qc_columns, 'case_status') THEN case_status END AS case_status,
       CASE WHEN contains(qc_columns, 'coalesce(payer_type') THEN coalesce(payer_type, 'NONE, STATED')
            WHEN contains(qc_columns, 'payer_type') THEN payer_type END AS payer_type,
       CASE WHEN contains(qc_columns, 'referral_date') THEN referral_date END AS referral_date,
       CASE WHEN contains(qc_columns, 'copay_amount') THEN copay_amount END AS copay_amount,
       CASE WHEN contains(qc_columns, 'quantity') THEN quantity END AS quantity,
       CASE WHEN contains(qc_columns, 'ship_date') THEN ship_date END AS ship_date,
       CASE WHEN contains(qc_columns, 'reviewer_note') THEN reviewer_note END AS reviewer_note,
       qc_rule_no,
       CASE WHEN regexp_matches(qc_columns, 'qc_rule\b') THEN qc_rule END AS qc_rule
FROM ${results_by_settings}
WHERE qc_rule_no <> 0 AND contains(qc_columns, 'qc_rule_no')
