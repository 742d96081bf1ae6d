-- Each staged collection visit, once for every subject that it belongs to.
SELECT DISTINCT ehb_id, visit_id, visit_time_date
FROM specimen_visits JOIN pseudonymized_link ON external_id = sample_subject_id
