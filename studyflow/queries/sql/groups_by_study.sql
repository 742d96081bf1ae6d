-- The staged sample groups of all studies.
SELECT * REPLACE (
    sample_subject_id[:255] AS sample_subject_id, external_reference[:255] AS external_reference,
    collection_site[:30] AS collection_site)
FROM group_candidates
ANTI JOIN faulty_candidates ON table_name = 'specimen_groups' AND row_id = sdg_id
