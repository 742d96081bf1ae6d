-- What was derived from cancelled aliquots, by walking every path that repeats no aliquot.
WITH RECURSIVE walks AS (
    SELECT aliquot_id, [aliquot_id] AS path FROM aliquot WHERE status = 'X'
    UNION ALL
    SELECT child, list_append(path, child)
    FROM walks JOIN known_derivations ON parent = aliquot_id
    WHERE NOT list_contains(path, child)
)
SELECT aliquot_id, path[1] AS cancelled_id, (len(path) - 1)::INTEGER AS distance, location_id
FROM aliquot JOIN walks USING (aliquot_id)
WHERE status IS DISTINCT FROM 'X'
QUALIFY row_number() OVER (PARTITION BY aliquot_id ORDER BY distance, cancelled_id) = 1
