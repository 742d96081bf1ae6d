-- The published demographics, without their ids.
SELECT study_id, answer['date_enrolled'] AS date_enrolled, answer['ethnicity'] AS ethnicity,
       answer['race'] AS race, answer['sex'] AS sex, answer['given_birth'] AS given_birth,
       answer['num_children'] AS num_children, ehb_id, ehb_id_int
FROM form_answers JOIN pseudonymized_link ON external_id = study_id
WHERE form_name = 'demographics' AND form_status IS NOT NULL
