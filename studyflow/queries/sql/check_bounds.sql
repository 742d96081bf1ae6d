-- The values of the study's candidates that are too long.
SELECT table_name, row_id, column_name, allowed, max(c.found) AS found
FROM candidate_cells c
WHERE study = '7316' AND c.found > allowed
GROUP BY ALL
