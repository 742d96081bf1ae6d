-- The staged records, with their cells in a map by column name.
SELECT form_name, export_id, record_no, cells, cells[1] AS study_id, cells[2] AS event,
       cells[-1] AS form_status, map(names, cells) AS answer
FROM form_tables
JOIN (
    SELECT form_name, list(column_name ORDER BY column_no) AS names FROM staged_columns GROUP BY 1
) USING (form_name)
