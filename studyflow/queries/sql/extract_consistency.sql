-- The staged rows whose group, visit or parent is not staged.
SELECT 'visit_group' AS reference, visit_id AS row_id, sdg_id AS missing_id
FROM specimen_visits ANTI JOIN specimen_groups USING (sdg_id)
UNION ALL
SELECT 'aliquot_group', aliquot_id, sdg_id
FROM specimen_aliquots ANTI JOIN specimen_groups USING (sdg_id)
UNION ALL
SELECT 'aliquot_visit', aliquot_id, visit_id
FROM specimen_aliquots ANTI JOIN specimen_visits USING (visit_id)
UNION ALL
SELECT 'aliquot_parent', made.aliquot_id, made.parent_aliquot_id
FROM specimen_aliquots made
ANTI JOIN specimen_aliquots source ON source.aliquot_id = made.parent_aliquot_id
WHERE made.parent_aliquot_id IS NOT NULL
