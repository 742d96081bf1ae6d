-- Each staged aliquot, once for every subject that it belongs to.
SELECT DISTINCT ehb_id, tube.*
FROM specimen_aliquots tube JOIN pseudonymized_link ON external_id = sample_subject_name
