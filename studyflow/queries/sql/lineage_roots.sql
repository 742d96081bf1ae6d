-- Each aliquot's roots, by walking every path that repeats no aliquot.
WITH RECURSIVE walks AS (
    SELECT aliquot_id, [aliquot_id] AS path
    FROM aliquot ANTI JOIN known_derivations ON child = aliquot_id
    UNION ALL
    SELECT child, list_append(path, child)
    FROM walks JOIN known_derivations ON parent = aliquot_id
    WHERE NOT list_contains(path, child)
)
SELECT aliquot_id, path[1] AS root_id, (min(len(path)) - 1)::INTEGER AS depth
FROM aliquot LEFT JOIN walks USING (aliquot_id)
GROUP BY ALL
