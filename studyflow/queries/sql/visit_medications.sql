-- The published medications, without their ids.
SELECT study_id AS visit_id, event AS visit_type, answer['meds___' || box] AS med_type, ehb_id
FROM (SELECT *, unnest(range(1, 6)) AS box FROM form_answers)
JOIN pseudonymized_link ON external_id = study_id
WHERE form_name = 'baseline_visit_data' AND med_type IS NOT NULL
