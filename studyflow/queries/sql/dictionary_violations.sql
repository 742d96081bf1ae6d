-- The staged answers that are not among their column's labels.
SELECT form_name, column_name, cells[column_no] AS cell, count(*) AS records,
       min(export_id) AS first_export_id
FROM staged_columns
JOIN field_columns USING (project, form_name, field_name, field_type, column_name)
JOIN form_tables USING (form_name)
WHERE field_type IN ('choice', 'checkbox') AND NOT list_contains(labels, cells[column_no])
GROUP BY ALL
