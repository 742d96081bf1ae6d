-- The staged aliquots of all studies.
SELECT * EXCLUDE (unreadable) REPLACE (
    disposed[:1] AS disposed, collection_site[:30] AS collection_site,
    tissue_type[:30] AS tissue_type, conc_units[:30] AS conc_units,
    sample_subject_name[:255] AS sample_subject_name, aliquot_name[:255] AS aliquot_name,
    potential_universal_id[:255] AS potential_universal_id, vol_units[:255] AS vol_units,
    visit_name[:2000] AS visit_name, sample_type_code[:2000] AS sample_type_code,
    secondary_sample_code[:2000] AS secondary_sample_code, draw_note[:2000] AS draw_note,
    collection_event_name[:2000] AS collection_event_name, collect_method[:2000] AS collect_method,
    specimen_category[:2000] AS specimen_category, sample_type[:4000] AS sample_type,
    secondary_sample_type[:4000] AS secondary_sample_type,
    full_sample_type_desc[:4000] AS full_sample_type_desc)
FROM (SELECT * FROM aliquot_candidates QUALIFY count(*) OVER (PARTITION BY study, aliquot_name) = 1)
ANTI JOIN faulty_candidates ON table_name = 'specimen_aliquots' AND row_id = aliquot_id
WHERE NOT unreadable
