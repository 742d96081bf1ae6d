-- The stored and rejected rows of each lab staging table.
SELECT 'specimen_groups' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM group_candidates WHERE study = '7316') - count(*) AS rejected
FROM specimen_groups
UNION ALL
SELECT 'specimen_visits', count(*),
       (SELECT count(*) FROM visit_candidates WHERE study = '7316') - count(*)
FROM specimen_visits
UNION ALL
SELECT 'specimen_aliquots', count(*),
       (SELECT count(*) FROM aliquot_candidates WHERE study = '7316') - count(*)
FROM specimen_aliquots
UNION ALL
SELECT 'cbio_sample', 0, 0
