-- Each dictionary field's columns: its own, or one per distinct code of a checkbox.
SELECT project, form_name, position, field_name, field_type, 0 AS box_no,
       field_name AS column_name, list_transform(choices, lambda c: c.label) AS labels
FROM form_dictionary
WHERE field_type <> 'checkbox'
UNION ALL
SELECT project, form_name, position, field_name, field_type, box_no,
       field_name || '___' || box.code, [box.label]
FROM (
    SELECT *, unnest(choices) AS box, generate_subscripts(choices, 1) AS box_no FROM form_dictionary
)
WHERE field_type = 'checkbox' AND box.code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project, field_name, box.code ORDER BY box_no) = 1
