-- The columns, rows and rejects of each staged table.
SELECT 'ehb_link' AS table_name, 8 AS column_count, (SELECT count(*) FROM link_table) AS row_count,
       (SELECT count(*) FROM link_rejects) AS rejected
UNION ALL
SELECT form_name, count(*)::INTEGER,
       (SELECT count(*) FROM form_tables t WHERE t.form_name = s.form_name),
       (SELECT count(*) FROM form_export_check c
        WHERE c.project = s.project AND c.form_name = s.form_name AND c.form_name NOT LIKE '%old%'
          AND outcome IN ('malformed', 'too_wide')
          AND export_id IN (SELECT export_id FROM form_exports WHERE value_mode = 'label'))
FROM staged_columns s
GROUP BY project, form_name
