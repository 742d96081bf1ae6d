-- The aliquot extract of all studies, before any check.
SELECT study, sdg_id, sample_subject_id AS sample_subject_name, collection_site,
       potential_universal_id, nullif(u_sd_visit_name, '') AS visit_name, aliquot_id,
       nullif(tube.name, '') AS aliquot_name, parent_aliquot_id, sample_id AS visit_id,
       tube.received_on, kind.* EXCLUDE (aliquot_id),
       nullif(u_sd_collect_event_name, '') AS collection_event_name,
       nullif(u_drw_alq_note, '') AS draw_note, nullif(u_tissue_type, '') AS tissue_type,
       nullif(u_specimen_category, '') AS specimen_category,
       nullif(u_collect_method, '') AS collect_method, u_received_date_time AS received_date_time,
       volume_received, volume_remaining, nullif(lab_unit.name, '') AS vol_units, concentration,
       nullif(u_units, '') AS conc_units, unit_id, disposed_flag, available_flag,
       nullif(u_disposed, '') AS disposed, location_id, collect_date_time, unreadable
FROM active_groups
JOIN lab_sample USING (sdg_id)
JOIN sample_user USING (sample_id)
JOIN aliquot tube USING (sample_id)
JOIN aliquot_user USING (aliquot_id)
JOIN vocabulary_lookup kind USING (aliquot_id)
JOIN aliquot_measures USING (aliquot_id)
LEFT JOIN lab_unit USING (unit_id)
LEFT JOIN (SELECT DISTINCT * FROM aliquot_formulation) ON child_aliquot_id = aliquot_id
WHERE tube.status NOT IN ('', 'X', 'U', 'S')
