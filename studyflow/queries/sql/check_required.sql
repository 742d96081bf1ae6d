-- The required values that the study's candidates lack.
SELECT DISTINCT table_name, row_id, column_name
FROM candidate_cells
WHERE study = '7316' AND required AND cell IS NULL
