-- The published meals, without their ids.
SELECT study_id AS visit_id, event AS meal_type, answer['meal_description'] AS meal_description,
       answer['healthy'] AS healthy, ehb_id
FROM form_answers JOIN pseudonymized_link ON external_id = study_id
WHERE form_name = 'meal_description_form' AND form_status IS NOT NULL
