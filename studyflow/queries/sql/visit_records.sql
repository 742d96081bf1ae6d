-- The typed, pseudonymized visits, each named by the record that it comes from.
SELECT export_id, record_no, study_id AS visit_id, event AS visit_type,
       try_cast(answer['height'] AS INTEGER) AS height,
       try_cast(answer['weight'] AS INTEGER) AS weight,
       try_cast(answer['prealb_b'] AS DOUBLE) AS prealbumin,
       try_cast(answer['creat_b'] AS DOUBLE) AS creatine,
       try_cast(answer['chol_b'] AS DOUBLE) AS total_chol,
       try_cast(answer['transferrin_b'] AS DOUBLE) AS transferrin,
       answer['ibd_flag'] IS NOT DISTINCT FROM 'No' AS ibd_flag, ehb_id
FROM form_answers
ANTI JOIN visit_rejects USING (export_id, record_no)
JOIN pseudonymized_link ON external_id = study_id
WHERE form_name = 'baseline_visit_data' AND form_status IS NOT NULL
