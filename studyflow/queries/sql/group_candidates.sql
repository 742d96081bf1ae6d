-- The group extract of all studies, before any check.
SELECT * FROM active_groups WHERE external_reference NOT IN ('0', '00')
