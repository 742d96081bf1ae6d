-- The records of whole-project exports, once per current form.
SELECT export_id, record_no, project, f.form_name,
       nullif(line[list_position(header, 'study_id')], '') AS study_id,
       nullif(line[list_position(header, 'redcap_event_name')], '') AS redcap_event_name,
       list_transform(names[3:-2], lambda n: nullif(line[list_position(header, n)], '')) AS cells,
       nullif(line[list_position(header, f.form_name || '_complete')], '') AS status_code
FROM export_records
JOIN (
    SELECT project, form_name, list(column_name ORDER BY column_no) AS names
    FROM form_schemas
    GROUP BY ALL
) f USING (project)
WHERE value_mode = 'raw' AND f.form_name NOT LIKE '%old%'
