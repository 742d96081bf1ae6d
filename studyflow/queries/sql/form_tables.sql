-- The records of all staged forms.
SELECT form_name, export_id, record_no,
       list_transform(range(1, width + 1), lambda place: nullif(line[place], '')) AS cells
FROM export_records
JOIN (SELECT project, form_name, count(*) AS width FROM staged_columns GROUP BY ALL)
    USING (project, form_name)
WHERE value_mode = 'label' AND form_name NOT LIKE '%old%' AND len(header) <= width
