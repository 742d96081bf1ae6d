-- The staged collection visits of all studies.
SELECT * REPLACE (
    sample_subject_id[:255] AS sample_subject_id, sd_group_name[:2000] AS sd_group_name,
    visit_name[:2000] AS visit_name, visit_description[:4000] AS visit_description)
FROM visit_candidates
ANTI JOIN faulty_candidates ON table_name = 'specimen_visits' AND row_id = visit_id
