-- The lab candidates with a missing or over-long value.
SELECT table_name, row_id FROM candidate_cells WHERE found > allowed OR (required AND cell IS NULL)
