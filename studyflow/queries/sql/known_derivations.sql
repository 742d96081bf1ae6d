-- The distinct derivations between two different known aliquots.
SELECT DISTINCT parent_aliquot_id AS parent, child_aliquot_id AS child
FROM aliquot_formulation
WHERE parent_aliquot_id IN (SELECT aliquot_id FROM aliquot)
  AND child_aliquot_id IN (SELECT aliquot_id FROM aliquot)
  AND parent_aliquot_id <> child_aliquot_id
