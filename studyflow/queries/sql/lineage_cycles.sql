-- The ids that reach each other, from the transitive closure.
WITH RECURSIVE reach AS (
    SELECT parent_aliquot_id AS above, child_aliquot_id AS below FROM aliquot_formulation
    UNION
    SELECT above, child_aliquot_id FROM reach JOIN aliquot_formulation ON parent_aliquot_id = below
)
SELECT down.above AS aliquot_id, min(down.below) AS cycle_id, count(*) AS cycle_size
FROM reach down JOIN reach back ON back.above = down.below AND back.below = down.above
GROUP BY ALL
