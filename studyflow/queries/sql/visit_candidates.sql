-- The visit extract of all studies, before any check.
SELECT study, sample_id AS visit_id, sample_subject_id, sdg_id, received_on::DATE AS received_on,
       nullif(u_sd_group_name, '') AS sd_group_name, nullif(u_sd_visit_name, '') AS visit_name,
       nullif(description, '') AS visit_description, u_visit_time_date::DATE AS visit_time_date
FROM active_groups JOIN lab_sample USING (sdg_id) JOIN sample_user USING (sample_id)
WHERE status NOT IN ('', 'X', 'U', 'S')
