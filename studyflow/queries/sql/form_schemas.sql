-- Each form's columns in order.
SELECT project, form_name,
       (row_number() OVER (
           PARTITION BY project, form_name ORDER BY section, position, field_name, box_no
       ))::INTEGER AS column_no,
       column_name, field_name, field_type
FROM (
    SELECT *, 3 AS section FROM field_columns
    UNION ALL BY NAME
    SELECT DISTINCT project, form_name, unnest([1, 2, 4]) AS section,
           unnest(['study_id', 'redcap_event_name', 'form_status']) AS column_name
    FROM form_dictionary
)
