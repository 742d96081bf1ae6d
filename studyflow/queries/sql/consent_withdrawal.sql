-- Each table's rows before and after the subjects who left of their own wish are erased.
WITH requests AS (
    SELECT study_id FROM choice_labels WHERE field_name = 'reason' AND label = 'Own wish'
), theirs AS (
    SELECT * FROM link_table
    WHERE ehb_id IN (
        SELECT ehb_id FROM link_table WHERE external_system_id = 1 AND external_id IN (FROM requests)
    )
), stored(table_name, pseudonym, record_id, group_name) AS (
    SELECT form_name, NULL, cells[1], NULL FROM form_tables
    UNION ALL SELECT 'portal_subject', ehb_id, NULL, NULL FROM portal_subject
    UNION ALL SELECT 'subject', ehb_id, study_id, NULL FROM subject_table
    UNION ALL SELECT 'meal', ehb_id, visit_id, NULL FROM meal_table
    UNION ALL SELECT 'visit', ehb_id, visit_id, NULL FROM visit_table
    UNION ALL SELECT 'visit_medications', ehb_id, visit_id, NULL FROM visit_medications
    UNION ALL SELECT 'specimen_groups', NULL, NULL, sample_subject_id FROM specimen_groups
    UNION ALL SELECT 'specimen_visits', NULL, NULL, sample_subject_id FROM specimen_visits
    UNION ALL SELECT 'specimen_aliquots', NULL, NULL, sample_subject_name FROM specimen_aliquots
), erased AS (
    SELECT table_name, count(*) AS gone FROM stored
    WHERE pseudonym IN (SELECT md5(ehb_id::VARCHAR) FROM theirs)
       OR record_id IN (FROM requests)
       OR record_id IN (SELECT external_id FROM theirs WHERE external_system_id = 1)
       OR group_name IN (SELECT external_id FROM theirs WHERE external_system_id = 2)
    GROUP BY ALL
)
SELECT table_name, row_count AS rows_before, row_count - coalesce(gone, 0) AS rows_after
FROM (
    SELECT table_name, row_count FROM full_refresh
    UNION ALL SELECT table_name, row_count FROM lab_staging
) LEFT JOIN erased USING (table_name)
