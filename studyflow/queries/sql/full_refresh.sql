-- The rows and subjects of each table that a refresh leaves.
SELECT table_name, row_count, NULL::BIGINT AS subject_count
FROM stage_all
WHERE table_name <> 'ehb_link'
UNION ALL SELECT 'etl_stats', 1, NULL
UNION ALL SELECT 'portal_subject', count(*), count(DISTINCT ehb_id) FROM portal_subject
UNION ALL SELECT 'subject', count(*), count(DISTINCT ehb_id) FROM subject_table
UNION ALL SELECT 'meal', count(*), count(DISTINCT ehb_id) FROM meal_table
UNION ALL SELECT 'visit', count(*), count(DISTINCT ehb_id) FROM visit_table
UNION ALL SELECT 'visit_medications', count(*), count(DISTINCT ehb_id) FROM visit_medications
